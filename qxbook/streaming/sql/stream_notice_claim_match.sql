WITH notices AS (
    SELECT DISTINCT notice_id, policy_id, epoch_us(notified_at) AS notified
    FROM death_notices
    WHERE policy_id IS NOT NULL AND notified_at IS NOT NULL),
delivered AS (SELECT DISTINCT row_id, policy_id, epoch_us(sent_at) AS sent FROM claim_feed)
SELECT notice_id, n.policy_id, count(row_id) AS match_count,
       first(row_id ORDER BY sent, row_id) AS first_row_id,
       min(sent - notified) // 1000000 AS wait_seconds
FROM notices n
LEFT JOIN delivered d
  ON d.policy_id = n.policy_id AND sent - notified BETWEEN 0 AND 720::BIGINT * 3600 * 1000000
GROUP BY notice_id, n.policy_id
