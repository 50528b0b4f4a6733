WITH $banded_policies, $rated
SELECT coalesce(r.age_cohort, 'ALL') AS age_cohort,
       coalesce(r.holder_gender, 'ALL') AS holder_gender,
       coalesce(r.smoking_status, 'ALL') AS smoking_status,
       coalesce(r.risk_class, 'ALL') AS risk_class,
       count(*) AS policy_count, count(*) FILTER (died) AS actual_deaths,
       sum(qx) AS expected_deaths,
       actual_deaths / nullif(expected_deaths, 0) AS ae_by_count,
       sum(if(died, sum_assured, 0)) / nullif(sum(sum_assured * qx), 0) AS ae_by_amount,
       (actual_deaths - expected_deaths) / nullif(sqrt(sum(qx * (1 - qx))), 0) AS z_score
FROM rated r
GROUP BY CUBE (r.age_cohort, r.holder_gender, r.smoking_status, r.risk_class)
HAVING count(*) > 0
