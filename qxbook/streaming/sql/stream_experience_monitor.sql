WITH $banded_policies, $rated,
lives AS (SELECT *, sum(qx) OVER (PARTITION BY age_cohort) AS band_expected FROM rated),
deaths AS (
    SELECT policy_id, year(min(accident_date))::INT AS accident_year FROM claims GROUP BY policy_id)
SELECT accident_year, age_cohort, count(*) AS actual_deaths, sum(sum_assured) AS actual_claim_total,
       max(band_expected) AS expected_deaths, actual_deaths / nullif(expected_deaths, 0) AS ae_ratio
FROM lives JOIN deaths USING (policy_id)
GROUP BY accident_year, age_cohort
