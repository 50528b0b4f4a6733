-- Each acceptable application once, classified and priced by the tariff.
SELECT DISTINCT a.application_id, a.sum_assured, a.submitted_at, t.*,
       t.law_rate * a.sum_assured AS net_premium,
       round_even(net_premium + 120 + 0.15e0 * net_premium, 0) AS annual_premium
FROM applicants a
JOIN tariff t
  ON t.holder_age = a.holder_age AND t.holder_gender = a.holder_gender
 AND t.is_smoker::INT = a.is_smoker
WHERE length(a.holder_name) <= 100 AND a.sum_assured > 0 AND a.sum_assured < 1e10
