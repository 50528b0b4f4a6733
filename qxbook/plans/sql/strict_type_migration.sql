WITH strict_policies AS (
    SELECT policy_id,
           try_cast(sum_assured::VARCHAR AS DECIMAL(12, 2)) AS amount,
           try_cast(annual_premium::VARCHAR AS DECIMAL(10, 2)) AS premium,
           CASE WHEN length(policy_id) > 50 OR length(holder_name) > 100 THEN 'too_long'
                WHEN amount > 0 AND amount < 1e10 AND premium > 0 AND premium < 1e8 THEN 'migrated'
                ELSE 'bad_amount' END AS outcome
    FROM policies),
strict_claims AS (
    SELECT claim_id, try_cast(claim_amount::VARCHAR AS DECIMAL(12, 2)) AS amount,
           CASE WHEN greatest(length(claim_id), length(policy_id)) > 50 THEN 'too_long'
                WHEN amount IS NULL OR amount = 0 OR amount >= 1e10 THEN 'bad_amount'
                WHEN policy_id IN (SELECT policy_id FROM strict_policies WHERE outcome = 'migrated')
                THEN 'migrated'
                ELSE 'orphan' END AS outcome
    FROM claims)
SELECT 'policies' AS table_name, policy_id AS row_key, outcome,
       if(outcome = 'migrated', amount, NULL) AS amount,
       if(outcome = 'migrated', premium, NULL) AS annual_premium
FROM strict_policies
UNION ALL
SELECT 'claims', claim_id, outcome, if(outcome = 'migrated', amount, NULL), NULL
FROM strict_claims
