WITH $tariff
SELECT policy_id, p.risk_class AS stored_class, p.annual_premium AS charged_premium,
       rule_class AS risk_class, law_rate * sum_assured AS net_premium, 120e0 AS expense_loading,
       0.15e0 * net_premium AS profit_loading,
       round_even(net_premium + expense_loading + profit_loading, 0) AS annual_premium
FROM policies p JOIN tariff USING (holder_age, holder_gender, is_smoker)
