WITH $banded_policies, $rated
SELECT age_cohort, (row_number() OVER largest_first)::INT AS risk_rank, policy_id, sum_assured,
       var_claim,
       sum(var_claim) OVER largest_first / nullif(sum(var_claim) OVER (PARTITION BY age_cohort), 0)
           AS cumulative_share
FROM rated
WHERE status = 'Active'
WINDOW largest_first AS (PARTITION BY age_cohort ORDER BY var_claim DESC, policy_id)
QUALIFY risk_rank <= 100
