WITH keyed AS (
    SELECT 'policy_feed' AS table_name, policy_id AS row_key, row_id,
           [holder_name, holder_age, holder_gender, is_smoker, sum_assured, annual_premium,
            risk_class, status] AS contents
    FROM policy_feed
    UNION ALL
    SELECT 'claim_feed', claim_id, row_id,
           [policy_id, claim_amount, accident_date, report_delay_days]
    FROM claim_feed
    UNION ALL
    SELECT 'rate_feed',
           age || '|' || gender || '|'
               || CASE is_smoker WHEN 'false' THEN '0' WHEN 'true' THEN '1' ELSE is_smoker END,
           row_id, [age, gender, is_smoker, qx, ex]
    FROM rate_feed)
SELECT table_name, row_key, count(DISTINCT row_id) AS row_count,
       count(DISTINCT contents) AS versions, min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM keyed
WHERE row_key IS NOT NULL
GROUP BY table_name, row_key
HAVING row_count >= 2
