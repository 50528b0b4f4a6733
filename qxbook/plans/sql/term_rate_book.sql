WITH RECURSIVE $curves, $unit_values
SELECT holder_age AS issue_age, holder_gender AS gender, is_smoker, term_years,
       100000 * assurance AS net_single_premium_100k, annuity_due,
       100000 * assurance / annuity_due AS net_annual_premium_100k
FROM unit_values
WHERE term_years <= 40
