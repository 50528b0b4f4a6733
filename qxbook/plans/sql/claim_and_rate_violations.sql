WITH $claim_rows, $rate_rows,
fields AS (
    SELECT 'claim_feed' AS table_name, row_id, unnest([
        ['claim_id', claim_id, if(length(claim_id) > 50, 'representable', NULL)],
        ['policy_id', policy_id, if(length(policy_id) > 50, 'representable', NULL)],
        ['claim_amount', delivered.claim_amount,
         if(claim_amount IS NULL, 'representable', if(claim_amount > 0, NULL, 'range'))],
        ['accident_date', delivered.accident_date,
         if(accident_date IS NULL, 'representable', NULL)],
        ['report_delay_days', delivered.report_delay_days,
         if(report_delay_days IS NULL, 'representable', if(report_delay_days < 0, 'range', NULL))]
    ]) AS field
    FROM claim_rows
    UNION ALL
    SELECT 'rate_feed', row_id, unnest([
        ['age', delivered.age, if(age IS NULL, 'representable', NULL)],
        ['gender', gender, if(gender IN ('Male', 'Female'), NULL, 'domain')],
        ['is_smoker', delivered.is_smoker, if(is_smoker IS NULL, 'domain', NULL)],
        ['qx', delivered.qx, if(qx IS NULL, 'representable', if(qx < 0 OR qx > 1, 'range', NULL))],
        ['ex', delivered.ex, if(ex IS NULL, 'representable', if(ex < 0, 'range', NULL))]])
    FROM rate_rows)
SELECT table_name, row_id, field[1] AS column_name,
       if(field[2] IS NULL, 'required', field[3]) AS rule, field[2] AS bad_value
FROM fields
WHERE rule IS NOT NULL
