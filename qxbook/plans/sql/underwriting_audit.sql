WITH $tariff,
priced AS (
    SELECT *, law_rate * sum_assured AS net, round_even(net + 120 + 0.15e0 * net, 0) AS formula
    FROM policies JOIN tariff USING (holder_age, holder_gender, is_smoker))
SELECT risk_class, rule_class, count(*) AS policy_count, sum(annual_premium) AS charged_total,
       sum(formula) AS formula_total,
       count(*) FILTER (annual_premium < formula) AS underpriced_count,
       sum(if(annual_premium < formula, formula - annual_premium, 0)) AS shortfall_total
FROM priced
GROUP BY risk_class, rule_class
