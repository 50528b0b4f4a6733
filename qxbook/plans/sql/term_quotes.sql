WITH RECURSIVE $curves, $unit_values, $tariff, $underwritten
SELECT application_id, term_years, sum_assured * assurance AS net_single_premium,
       net_single_premium / annuity_due AS net_annual_premium,
       round_even(1.15e0 * net_annual_premium + 120, 0) AS office_annual_premium
FROM underwritten JOIN unit_values USING (holder_age, holder_gender, is_smoker)
WHERE term_years IN (3, 10, 20)
