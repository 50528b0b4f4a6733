WITH cells AS (
    SELECT holder_age AS age, holder_gender AS gender, is_smoker, count(*) AS n,
           count(*) FILTER (status = 'Claimed') AS d, 1.96e0 AS z
    FROM policies
    GROUP BY holder_age, holder_gender, is_smoker)
SELECT age AS holder_age, gender AS holder_gender, is_smoker, n AS policy_count, d AS deaths,
       d / n AS crude_qx,
       if(d = 0, 0, (d + z * z / 2 - z * sqrt(d * (n - d) / n + z * z / 4)) / (n + z * z))
           AS lower_qx,
       (d + z * z / 2 + z * sqrt(d * (n - d) / n + z * z / 4)) / (n + z * z) AS upper_qx,
       least(sqrt(d / 1082), 1) AS credibility, qx AS table_qx,
       credibility * crude_qx + (1 - credibility) * qx AS blended_qx
FROM cells LEFT JOIN mortality_life_table USING (age, gender, is_smoker)
