SELECT year(accident_date)::INT AS accident_year, count(*) AS claim_count,
       round(sum(claim_amount), 2) AS claim_total,
       round(avg(report_delay_days), 2) AS avg_delay_days, max(report_delay_days) AS max_delay_days
FROM claims
GROUP BY accident_year
