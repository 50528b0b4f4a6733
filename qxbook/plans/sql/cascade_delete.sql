WITH deleted AS (SELECT policy_id FROM policies SEMI JOIN policy_removals USING (policy_id))
SELECT 'policies' AS table_name, policy_id AS row_key, policy_id, sum_assured AS amount
FROM policies ANTI JOIN deleted USING (policy_id)
UNION ALL
SELECT 'claims', claim_id, policy_id, claim_amount
FROM claims ANTI JOIN deleted USING (policy_id)
