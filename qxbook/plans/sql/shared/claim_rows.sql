-- Each delivered claim row once, converted, and whether it is valid.
SELECT *, coalesce(
           length(claim_id) <= 50 AND length(policy_id) <= 50 AND claim_amount > 0
           AND accident_date IS NOT NULL AND report_delay_days >= 0, false) AS is_valid
FROM (SELECT DISTINCT row_id, claim_id, policy_id,
             try_cast(regexp_extract(f.claim_amount, '^-?[0-9]{1,10}(\.[0-9]{1,2})?\z') AS DOUBLE)
                 AS claim_amount,
             CASE WHEN regexp_full_match(f.accident_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND f.accident_date >= '0001'
                  THEN try_cast(f.accident_date AS DATE) END AS accident_date,
             try_cast(regexp_extract(f.report_delay_days, '^-?[0-9]{1,9}\z') AS INT)
                 AS report_delay_days,
             f AS delivered
      FROM claim_feed f)
