SELECT as_of_date, count(claim_id) AS unreported_count,
       coalesce(sum(claim_amount), 0) AS unreported_total,
       (as_of_date - min(accident_date))::INT AS longest_wait_days
FROM (SELECT DATE '2023-01-01' + range::INT AS as_of_date FROM range(1096))
LEFT JOIN claims ON accident_date <= as_of_date AND as_of_date - accident_date < report_delay_days
GROUP BY as_of_date
