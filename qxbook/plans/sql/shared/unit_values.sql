-- Present values at 4% of a unit of cover and of a unit a year, per cell and term.
SELECT age AS holder_age, gender AS holder_gender, is_smoker, year_no AS term_years,
       sum(alive * qx / pow(1.04, year_no)) OVER so_far AS assurance,
       sum(alive / pow(1.04, year_no - 1)) OVER so_far AS annuity_due
FROM curves
WINDOW so_far AS (PARTITION BY age, gender, is_smoker ORDER BY year_no)
