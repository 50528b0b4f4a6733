-- The banded policies that have a rate.
SELECT p.*, l.qx, sum_assured * sum_assured * l.qx * (1 - l.qx) AS var_claim
FROM banded_policies p
JOIN mortality_life_table l
  ON (l.age, l.gender, l.is_smoker) = (p.holder_age, p.holder_gender, p.is_smoker)
