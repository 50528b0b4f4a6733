WITH $banded_policies, $rated, $three_years
SELECT unnest(['survival_probabilities', 'term_assurance_pricing']) AS study, true AS succeeded,
       count(*) AS row_count, NULL::BIGINT AS policy_count
FROM three_years
WHERE age IN (25, 45, 65)
UNION ALL
SELECT 'experience_study', true, count(DISTINCT age_cohort), count(*) FROM rated
UNION ALL
SELECT 'loading_analysis', true, count(DISTINCT (risk_class, is_smoker)), count(*) FROM rated
