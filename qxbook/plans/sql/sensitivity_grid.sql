WITH $three_years,
scenarios AS (
    SELECT *, 1 / (1 + interest_percent / 100) AS v,
           least(q0 * mortality_percent / 100, 1) AS s0,
           least(q1 * mortality_percent / 100, 1) AS s1,
           least(q2 * mortality_percent / 100, 1) AS s2
    FROM (SELECT *, unnest([80, 100, 115, 150, 200, 800]) AS mortality_percent
          FROM (SELECT *, unnest(range(9))::INT AS interest_percent FROM three_years))),
valued AS (
    SELECT interest_percent, mortality_percent, risk_class,
           sum_assured * (v * s0 + v * v * (1 - s0) * s1 + v * v * v * (1 - s0) * (1 - s1) * s2)
               AS outgo,
           (annual_premium - 120) * (1 + v * (1 - s0) + v * v * (1 - s0) * (1 - s1)) AS income
    FROM policies p
    JOIN scenarios s ON (s.age, s.gender, s.is_smoker) = (holder_age, holder_gender, p.is_smoker)
    WHERE status = 'Active')
SELECT interest_percent, mortality_percent, risk_class, count(*) AS policy_count,
       sum(outgo) AS epv_claims, sum(income) AS epv_income,
       count(*) FILTER (outgo > income) AS loss_making_count,
       sum(greatest(outgo - income, 0)) AS shortfall_total
FROM valued
GROUP BY interest_percent, mortality_percent, risk_class
