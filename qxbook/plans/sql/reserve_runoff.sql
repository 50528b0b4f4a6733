WITH RECURSIVE $curves, $unit_values
SELECT policy_id, 10 - later.term_years AS years_elapsed,
       sum_assured * issue.assurance / issue.annuity_due AS net_annual_premium,
       sum_assured * later.assurance - net_annual_premium * later.annuity_due AS reserve
FROM policies p
JOIN unit_values issue USING (holder_age, holder_gender, is_smoker)
JOIN unit_values later
  ON (later.holder_age + later.term_years, later.holder_gender, later.is_smoker)
   = (p.holder_age + 10, p.holder_gender, p.is_smoker)
WHERE status = 'Active' AND issue.term_years = 10 AND later.term_years < 10
