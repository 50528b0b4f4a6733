WITH $tariff,
built AS (SELECT holder_age AS age, holder_gender AS gender, is_smoker, law_rate FROM tariff)
SELECT age, gender, is_smoker, least(law_rate, 0.99) AS qx,
       greatest(85 - age + if(gender = 'Female', 4, 0) - if(is_smoker, 6, 0), 1)::DOUBLE AS ex,
       l.qx AS replaced_qx
FROM built LEFT JOIN mortality_life_table l USING (age, gender, is_smoker)
