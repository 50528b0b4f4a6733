-- Cells whose cohort has the next two ages as well, with the three rates.
SELECT s.age, s.gender, s.is_smoker, s.qx AS q0,
       max(l.qx) FILTER (l.age = s.age + 1) AS q1,
       max(l.qx) FILTER (l.age = s.age + 2) AS q2
FROM mortality_life_table s
JOIN mortality_life_table l USING (gender, is_smoker)
WHERE l.age - s.age IN (1, 2)
GROUP BY s.age, s.gender, s.is_smoker, s.qx
HAVING count(*) = 2
