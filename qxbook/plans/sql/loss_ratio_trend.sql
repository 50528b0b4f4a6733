WITH matched AS (
    SELECT risk_class, date_trunc('month', accident_date)::DATE AS month, claim_amount
    FROM claims JOIN policies USING (policy_id)),
span AS (SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM matched),
grid AS (
    SELECT *, unnest((FROM span))::DATE AS accident_month
    FROM (SELECT risk_class, sum(annual_premium) AS premiums FROM policies GROUP BY risk_class))
SELECT risk_class, accident_month, count(*) FILTER (month = accident_month) AS claim_count,
       coalesce(sum(claim_amount) FILTER (month = accident_month), 0) AS claim_total,
       coalesce(sum(claim_amount)
                    FILTER (date_diff('month', month, accident_month) BETWEEN 0 AND 11), 0)
           AS trailing_total,
       if(date_diff('month', (SELECT min(month) FROM matched), accident_month) >= 11,
          trailing_total / premiums, NULL) AS loss_ratio
FROM grid LEFT JOIN matched USING (risk_class)
GROUP BY risk_class, accident_month, premiums
