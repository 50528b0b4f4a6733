-- A life followed from each cell, a year at a time, until a rate is missing. Needs WITH RECURSIVE.
SELECT age, gender, is_smoker, 1 AS year_no, qx, 1::DOUBLE AS alive
FROM mortality_life_table
UNION ALL
SELECT c.age, c.gender, c.is_smoker, c.year_no + 1, l.qx, c.alive * (1 - c.qx)
FROM curves c
JOIN mortality_life_table l
  ON (l.age, l.gender, l.is_smoker) = (c.age + c.year_no, c.gender, c.is_smoker)
