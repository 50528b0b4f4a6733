WITH $rate_rows, $policy_rows, $claim_rows,
screened AS (
    SELECT 'mortality_life_table' AS table_name, row_id, if(is_valid, NULL, 'invalid') AS refusal,
           concat_ws('|', age, gender, is_smoker) AS row_key, qx AS control
    FROM rate_rows
    UNION ALL
    SELECT 'policies', row_id, if(is_valid, NULL, 'invalid'), policy_id, sum_assured
    FROM policy_rows
    UNION ALL
    SELECT 'claims', row_id,
           CASE WHEN NOT is_valid THEN 'invalid'
                WHEN policy_id NOT IN (SELECT policy_id FROM policy_rows WHERE is_valid)
                THEN 'orphan' END,
           claim_id, claim_amount
    FROM claim_rows),
deliveries AS (
    SELECT 'mortality_life_table' AS table_name, row_id FROM rate_feed
    UNION ALL SELECT 'policies', row_id FROM policy_feed
    UNION ALL SELECT 'claims', row_id FROM claim_feed),
outcomes AS (
    SELECT table_name, row_id, control,
           coalesce(refusal, if(row_id = min(row_id) OVER same_key, 'loaded', 'duplicate_key'))
               AS outcome
    FROM screened
    WINDOW same_key AS (PARTITION BY table_name, row_key, refusal)
    UNION ALL
    SELECT table_name, row_id, NULL, 'repeat'
    FROM deliveries
    QUALIFY row_number() OVER (PARTITION BY table_name, row_id) > 1)
SELECT table_name, outcome, count(*) AS row_count, min(row_id) AS first_row_id,
       sum(control) FILTER (outcome = 'loaded') AS control_total
FROM outcomes
GROUP BY table_name, outcome
