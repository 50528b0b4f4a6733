WITH $banded_policies, $rated
SELECT risk_class, age_cohort, count(*) AS policy_count, sum(annual_premium) AS premium_total,
       sum(qx * sum_assured) AS mortality_total, sum(120e0) AS expense_total,
       sum(annual_premium - qx * sum_assured - 120) AS profit_total,
       profit_total / nullif(mortality_total, 0) AS profit_rate,
       count(*) FILTER (annual_premium - qx * sum_assured - 120 < 0) AS loss_making_count
FROM rated
GROUP BY risk_class, age_cohort
