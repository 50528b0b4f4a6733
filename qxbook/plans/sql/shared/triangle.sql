-- Known claims per accident month and lag, at that lag and up to it.
SELECT g.accident_month, g.lag_months::INT AS lag_months,
       count(*) FILTER (known_lag = lag_months) AS claim_count,
       coalesce(sum(claim_amount) FILTER (known_lag = lag_months), 0) AS claim_total,
       count(*) FILTER (known_lag <= lag_months) AS cumulative_count,
       coalesce(sum(claim_amount) FILTER (known_lag <= lag_months), 0) AS cumulative_total
FROM (SELECT accident_month,
             unnest(range(date_diff('month', accident_month, DATE '2025-12-31') + 1)) AS lag_months
      FROM (SELECT DISTINCT accident_month FROM developing_claims WHERE known_lag IS NOT NULL)) g
JOIN developing_claims USING (accident_month)
GROUP BY g.accident_month, g.lag_months
