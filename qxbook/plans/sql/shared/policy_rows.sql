-- Each delivered policy row once, converted, and whether it is valid.
SELECT *, coalesce(
           length(policy_id) <= 50 AND length(holder_name) <= 100
           AND holder_age BETWEEN 18 AND 80 AND holder_gender IN ('Male', 'Female')
           AND is_smoker IS NOT NULL AND sum_assured > 0 AND annual_premium > 0
           AND risk_class IN ('Preferred', 'Standard', 'Substandard')
           AND coalesce(status, 'Active') IN ('Active', 'Expired', 'Claimed'), false) AS is_valid
FROM (SELECT DISTINCT row_id, batch_id, sent_at, policy_id, holder_name,
             try_cast(regexp_extract(f.holder_age, '^-?[0-9]{1,9}\z') AS INT) AS holder_age,
             holder_gender,
             CASE WHEN f.is_smoker IN ('0', 'false', '1', 'true')
                  THEN f.is_smoker IN ('1', 'true') END AS is_smoker,
             try_cast(regexp_extract(f.sum_assured, '^-?[0-9]{1,10}(\.[0-9]{1,2})?\z') AS DOUBLE)
                 AS sum_assured,
             try_cast(regexp_extract(f.annual_premium, '^-?[0-9]{1,8}(\.[0-9]{1,2})?\z') AS DOUBLE)
                 AS annual_premium,
             risk_class,
             if(f.status = '', 'Active', f.status) AS status,
             f AS delivered
      FROM policy_feed f)
