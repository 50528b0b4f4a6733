WITH $banded_policies, $rated,
placed AS (
    SELECT *, ceil(100 * row_number() OVER (ORDER BY sum_assured, policy_id)
                   / count(*) OVER ())::INT AS percentile_no
    FROM rated
    WHERE status = 'Active')
SELECT percentile_no, count(*) AS policy_count, max(sum_assured) AS max_sum_assured,
       sum(sum_assured) AS sum_assured_total, sum(sum_assured * qx) AS expected_claim_total,
       sum(sum(sum_assured)) OVER (ORDER BY percentile_no) / sum(sum(sum_assured)) OVER ()
           AS cumulative_cover_share
FROM placed
GROUP BY percentile_no
