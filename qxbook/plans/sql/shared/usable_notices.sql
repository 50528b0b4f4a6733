-- Each complete notice of a stored policy once.
SELECT DISTINCT n.*, p.sum_assured, p.status
FROM death_notices n
JOIN policies p USING (policy_id)
WHERE n.accident_date IS NOT NULL AND n.report_delay_days >= 0
