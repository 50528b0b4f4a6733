WITH $banded_policies
SELECT name_key, holder_age, holder_gender, count(*) AS policy_count,
       sum(sum_assured) AS sum_assured_total, sum(annual_premium) AS premium_total,
       max(sum_assured) AS largest_sum_assured, min(policy_id) AS first_policy_id,
       count(DISTINCT is_smoker) = 2 AS smoker_conflict
FROM banded_policies
WHERE status = 'Active' AND name_key != ''
GROUP BY name_key, holder_age, holder_gender
HAVING count(*) >= 2
