-- The default mortality law and underwriting rule at every insurable cell.
SELECT holder_age::INT AS holder_age, holder_gender, is_smoker,
       0.00035e0 * exp(0.075e0 * (holder_age - 18))
           * if(holder_gender = 'Male', 1.2e0, 1) * if(is_smoker, 2.3e0, 1) AS law_rate,
       CASE WHEN is_smoker OR holder_age > 55 THEN 'Substandard'
            WHEN holder_age < 35 THEN 'Preferred'
            ELSE 'Standard' END AS rule_class
FROM (SELECT *, unnest([false, true]) AS is_smoker
      FROM (SELECT range AS holder_age, unnest(['Male', 'Female']) AS holder_gender
            FROM range(18, 81)))
