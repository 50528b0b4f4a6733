SELECT 'policies' AS table_name, policy_id AS row_key, holder_name, status, sum_assured AS amount
FROM policies
UNION ALL BY NAME
SELECT 'claims' AS table_name, claim_id AS row_key, claim_amount AS amount, accident_date
FROM claims
UNION ALL BY NAME
SELECT 'mortality_life_table' AS table_name, concat_ws('|', age, gender, is_smoker::INT) AS row_key,
       qx::VARCHAR::DECIMAL(18, 6)::DOUBLE AS qx, ex::VARCHAR::DECIMAL(18, 1)::DOUBLE AS ex
FROM mortality_life_table
