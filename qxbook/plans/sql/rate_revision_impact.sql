WITH $banded_policies, $rated, $rate_rows, $new_rates,
compared AS (
    SELECT r.*, coalesce(n.qx, r.qx) AS new_qx
    FROM rated r
    LEFT JOIN new_rates n
      ON (n.age, n.gender, n.is_smoker) = (r.holder_age, r.holder_gender, r.is_smoker)
    WHERE status = 'Active')
SELECT risk_class, age_cohort, count(*) AS policy_count,
       count(*) FILTER (new_qx != qx) AS revised_count,
       sum(sum_assured * qx) AS old_expected_claims,
       sum(sum_assured * new_qx) AS new_expected_claims,
       count(*) FILTER (annual_premium >= sum_assured * qx
                        AND annual_premium < sum_assured * new_qx) AS newly_underpriced
FROM compared
GROUP BY risk_class, age_cohort
