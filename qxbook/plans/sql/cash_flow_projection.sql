WITH RECURSIVE $curves
SELECT risk_class, year_no, sum(alive) AS expected_in_force, sum(alive * qx) AS expected_deaths,
       sum(alive * annual_premium) AS premiums, sum(alive * 120) AS expenses,
       sum(alive * qx * sum_assured) AS claim_cost,
       (premiums - expenses) / pow(1.04, year_no - 1) - claim_cost / pow(1.04, year_no)
           AS present_value
FROM policies p
JOIN curves c ON (c.age, c.gender, c.is_smoker) = (holder_age, holder_gender, p.is_smoker)
WHERE status = 'Active' AND holder_age + year_no - 1 <= 80
GROUP BY risk_class, year_no
