WITH $banded_policies, $rated
SELECT holder_age, holder_gender, is_smoker, count(*) AS policy_count,
       sum(sum_assured) AS sum_assured_total, sum(annual_premium) AS premium_total,
       count(*) FILTER (died) AS claimed_count
FROM banded_policies ANTI JOIN rated USING (policy_id)
GROUP BY holder_age, holder_gender, is_smoker
