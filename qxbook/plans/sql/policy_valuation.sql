WITH $three_years,
valued AS (
    SELECT *, 1 + (1 - q0) / 1.04e0 + (1 - q0) * (1 - q1) / pow(1.04, 2) AS annuity
    FROM policies p
    JOIN three_years t ON (t.age, t.gender, t.is_smoker) = (holder_age, holder_gender, p.is_smoker)
    WHERE status = 'Active')
SELECT policy_id,
       sum_assured * (q0 / 1.04e0 + (1 - q0) * q1 / pow(1.04, 2)
                      + (1 - q0) * (1 - q1) * q2 / pow(1.04, 3)) AS epv_claims,
       annual_premium * annuity AS epv_premiums, 120 * annuity AS epv_expenses,
       epv_claims + epv_expenses - epv_premiums AS reserve
FROM valued
