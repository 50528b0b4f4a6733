WITH $banded_policies, $tariff, $usable_notices,
rebuilt AS (
    SELECT age_cohort, sum_assured AS s, law_rate AS q,
           policy_id IN (SELECT policy_id FROM usable_notices) AS notified
    FROM banded_policies JOIN tariff USING (holder_age, holder_gender, is_smoker))
SELECT age_cohort, count(*) AS total_policies,
       round(sum(s * q), 2) AS expected_claim_total,
       round(sum(if(notified, s, 0)), 2) AS actual_claim_total,
       round(sqrt(sum(s * s * q * (1 - q))), 2) AS std_dev_expected,
       round(sum(q), 2) AS expected_deaths,
       count(*) FILTER (notified) AS actual_deaths
FROM rebuilt
GROUP BY age_cohort
