-- Claims with their accident month and, if reported by the end of 2025, their lag in months.
SELECT *, date_trunc('month', accident_date)::DATE AS accident_month,
       CASE WHEN report_delay_days <= DATE '2025-12-31' - accident_date
            THEN date_diff('month', accident_date, accident_date + report_delay_days)
       END AS known_lag
FROM claims
