WITH $counted_changes,
instants AS (
    SELECT policy_id, utc_time, arg_max(new_status, change_id) AS new_status
    FROM counted_changes
    GROUP BY policy_id, utc_time),
states AS (
    SELECT p.*, coalesce(new_status, 'Active') AS opens,
           lead(coalesce(new_status, 'Active'))
               OVER (PARTITION BY p.policy_id ORDER BY month_start) AS closes
    FROM (SELECT policy_id, risk_class, sum_assured,
                 unnest(generate_series(TIMESTAMP '2023-01-01', TIMESTAMP '2026-01-01',
                                        INTERVAL 1 MONTH)) AS month_start
          FROM policies) p
    ASOF LEFT JOIN instants i ON i.policy_id = p.policy_id AND p.month_start > i.utc_time)
SELECT risk_class, month_start::DATE AS month_start,
       count(*) FILTER (opens = 'Active') AS opening_active,
       count(*) FILTER (opens = 'Active' AND closes = 'Expired') AS expired,
       count(*) FILTER (opens = 'Active' AND closes = 'Claimed') AS claimed,
       count(*) FILTER (opens != 'Active' AND closes = 'Active') AS reinstated,
       count(*) FILTER (closes = 'Active') AS closing_active,
       sum(if(closes = 'Active', sum_assured, 0)) AS closing_cover
FROM states
WHERE closes IS NOT NULL
GROUP BY ALL
