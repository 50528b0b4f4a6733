WITH RECURSIVE $curves
SELECT age, gender, is_smoker, year_no, qx, alive * (1 - qx) AS survival,
       alive * qx AS deferred_mortality,
       sum(alive * (1 - qx)) OVER (PARTITION BY age, gender, is_smoker ORDER BY year_no)
           AS expected_years
FROM curves
