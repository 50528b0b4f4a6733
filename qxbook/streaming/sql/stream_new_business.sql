WITH $tariff, $underwritten
SELECT make_timestamp(epoch_us(submitted_at))::DATE AS submitted_on, rule_class AS risk_class,
       count(*) AS application_count, sum(sum_assured) AS sum_assured_total,
       sum(annual_premium) AS premium_total
FROM underwritten
WHERE submitted_at IS NOT NULL
GROUP BY submitted_on, rule_class
