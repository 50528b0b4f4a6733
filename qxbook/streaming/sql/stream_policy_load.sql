WITH $policy_rows
SELECT policy_id, holder_name, holder_age, holder_gender, is_smoker, sum_assured, annual_premium,
       risk_class, status, row_id, count(*) OVER (PARTITION BY policy_id) AS versions
FROM policy_rows
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY sent_at DESC, row_id DESC) = 1
