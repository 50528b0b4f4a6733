-- Numbers go through their shortest text, so that a half is rounded as it reads.
WITH script AS (
    SELECT 1 AS section, age AS size, if(gender = 'Male', 'a', 'b') AS id, is_smoker::INT AS step,
           'mortality_life_table' AS table_name,
           format('INSERT INTO mortality_life_table (age, gender, is_smoker, qx, ex) '
                  || 'VALUES ({}, ''{}'', {}, {}, {});', age, gender, is_smoker::INT,
                  qx::VARCHAR::DECIMAL(38, 6)::VARCHAR, ex::VARCHAR::DECIMAL(38, 1)::VARCHAR)
               AS statement
    FROM mortality_life_table
    UNION ALL
    SELECT 2, length(policy_id), policy_id, 0, 'policies',
           format('INSERT INTO policies (policy_id, holder_name, holder_age, holder_gender, '
                  || 'is_smoker, sum_assured, annual_premium, risk_class, status) '
                  || 'VALUES (''{}'', ''{}'', {}, ''{}'', {}, {}, {}, ''{}'', {});',
                  replace(policy_id, '''', ''''''), replace(holder_name, '''', ''''''),
                  holder_age, holder_gender, is_smoker::INT,
                  replace(sum_assured::VARCHAR::DECIMAL(38, 2)::VARCHAR, '.00', ''),
                  replace(annual_premium::VARCHAR::DECIMAL(38, 2)::VARCHAR, '.00', ''),
                  risk_class, coalesce('''' || status || '''', 'NULL'))
    FROM policies
    UNION ALL
    SELECT 3, length(claim_id), claim_id, 0, 'claims',
           format('INSERT INTO claims (claim_id, policy_id, claim_amount, accident_date, '
                  || 'report_delay_days) VALUES (''{}'', ''{}'', {}, ''{}'', {});',
                  replace(claim_id, '''', ''''''), replace(policy_id, '''', ''''''),
                  replace(claim_amount::VARCHAR::DECIMAL(38, 2)::VARCHAR, '.00', ''),
                  accident_date::VARCHAR, report_delay_days)
    FROM claims
    UNION ALL
    SELECT 3, length(claim_id), claim_id, 1, 'claims',
           format('UPDATE policies SET status = ''Claimed'' WHERE policy_id = ''{}'';',
                  replace(policy_id, '''', ''''''))
    FROM claims)
SELECT row_number() OVER (ORDER BY section, size, id, step) AS statement_no, table_name, statement
FROM script
