WITH $policy_rows
SELECT row_id, policy_id, holder_name, holder_age, holder_gender, is_smoker, sum_assured,
       annual_premium, risk_class, status,
       (delivered.holder_age IS NOT NULL AND holder_age IS NULL)::INT
       + (delivered.is_smoker IS NOT NULL AND is_smoker IS NULL)::INT
       + (delivered.sum_assured IS NOT NULL AND sum_assured IS NULL)::INT
       + (delivered.annual_premium IS NOT NULL AND annual_premium IS NULL)::INT
           AS unconvertible_fields
FROM policy_rows
