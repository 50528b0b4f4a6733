WITH deaths AS (
    SELECT min(accident_date) AS died_on, sum_assured
    FROM death_notices JOIN policies USING (policy_id)
    WHERE accident_date IS NOT NULL
    GROUP BY policy_id, sum_assured),
days AS (SELECT DISTINCT died_on + unnest(range(7))::INT AS window_end FROM deaths)
SELECT window_end, count(*) FILTER (died_on > window_end - 7) AS deaths_7d,
       sum(sum_assured) FILTER (died_on > window_end - 7) AS cover_7d,
       count(*) FILTER (died_on <= window_end - 7) AS deaths_prior_28d,
       deaths_7d >= 5 AND deaths_7d > deaths_prior_28d / 2 AS alert
FROM days JOIN deaths ON died_on BETWEEN window_end - 34 AND window_end
GROUP BY window_end
