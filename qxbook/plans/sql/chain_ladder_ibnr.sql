WITH $developing_claims, $triangle,
factors AS (
    SELECT now.lag_months,
           if(sum(now.cumulative_total) = 0 OR sum(next.claim_count) = 0, 1,
              sum(next.cumulative_total) / sum(now.cumulative_total)) AS factor
    FROM triangle now
    JOIN triangle next
      ON next.accident_month = now.accident_month AND next.lag_months = now.lag_months + 1
    GROUP BY now.lag_months),
months AS (
    SELECT accident_month, date_diff('month', accident_month, DATE '2025-12-31') AS age,
           sum(claim_amount) FILTER (known_lag IS NOT NULL) AS reported_total,
           coalesce(sum(claim_amount) FILTER (known_lag IS NULL), 0) AS reported_later
    FROM developing_claims
    GROUP BY accident_month
    HAVING count(known_lag) > 0),
developed AS (
    SELECT *, coalesce((SELECT product(factor) FROM factors WHERE lag_months >= age), 1)
               AS development_factor
    FROM months)
SELECT accident_month, reported_total, development_factor,
       reported_total * development_factor AS ultimate_total,
       ultimate_total - reported_total AS ibnr, reported_later
FROM developed
