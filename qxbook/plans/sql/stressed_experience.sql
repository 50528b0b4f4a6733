WITH $banded_policies, $rated,
stressed AS (SELECT age_cohort, died, sum_assured AS s, least(8 * qx, 1) AS q FROM rated)
SELECT age_cohort, count(*) AS total_policies,
       round(sum(s * q), 2) AS expected_claim_total,
       round(sum(if(died, s, 0)), 2) AS actual_claim_total,
       round(sqrt(sum(s * s * q * (1 - q))), 2) AS std_dev_expected,
       round(sum(q), 2) AS expected_deaths,
       count(*) FILTER (died) AS actual_deaths
FROM stressed
GROUP BY age_cohort
