WITH $policy_rows,
fields AS (
    SELECT row_id, unnest([
        ['policy_id', policy_id, if(length(policy_id) > 50, 'representable', NULL)],
        ['holder_name', holder_name, if(length(holder_name) > 100, 'representable', NULL)],
        ['holder_age', delivered.holder_age,
         if(holder_age IS NULL, 'representable', if(holder_age BETWEEN 18 AND 80, NULL, 'range'))],
        ['holder_gender', holder_gender, if(holder_gender IN ('Male', 'Female'), NULL, 'domain')],
        ['is_smoker', delivered.is_smoker, if(is_smoker IS NULL, 'domain', NULL)],
        ['sum_assured', delivered.sum_assured,
         if(sum_assured IS NULL, 'representable', if(sum_assured > 0, NULL, 'range'))],
        ['annual_premium', delivered.annual_premium,
         if(annual_premium IS NULL, 'representable', if(annual_premium > 0, NULL, 'range'))],
        ['risk_class', risk_class,
         if(risk_class IN ('Preferred', 'Standard', 'Substandard'), NULL, 'domain')],
        ['status', coalesce(status, ''),
         if(status NOT IN ('Active', 'Expired', 'Claimed'), 'domain', NULL)]]) AS field
    FROM policy_rows)
SELECT row_id, field[1] AS column_name, if(field[2] IS NULL, 'required', field[3]) AS rule,
       field[2] AS bad_value
FROM fields
WHERE rule IS NOT NULL
