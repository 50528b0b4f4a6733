WITH $claim_rows, $rate_rows,
screened AS (
    SELECT 'claims' AS table_name, row_id, claim_id AS row_key, claim_amount AS control,
           CASE WHEN NOT is_valid THEN 'invalid'
                WHEN policy_id NOT IN (SELECT policy_id FROM policies) THEN 'orphan'
                WHEN claim_id IN (SELECT claim_id FROM claims) THEN 'key_stored' END AS refusal
    FROM claim_rows
    UNION ALL
    SELECT 'mortality_life_table', row_id, concat_ws('|', age, gender, is_smoker), r.qx,
           CASE WHEN NOT is_valid THEN 'invalid' WHEN l.qx IS NOT NULL THEN 'key_stored' END
    FROM rate_rows r LEFT JOIN mortality_life_table l USING (age, gender, is_smoker)),
offers AS (
    SELECT *, coalesce(refusal, if(row_id > min(row_id) OVER same, 'duplicate', NULL)) AS fault
    FROM screened WINDOW same AS (PARTITION BY table_name, row_key, refusal)),
opening AS (
    SELECT 'claims' AS table_name, count(*) AS size, coalesce(sum(claim_amount), 0) AS total
    FROM claims
    UNION ALL
    SELECT 'mortality_life_table', count(*), coalesce(sum(qx), 0) FROM mortality_life_table)
SELECT s.table_name, attempt, count(row_id) AS offered_rows,
       count(*) FILTER (fault = 'invalid') AS invalid_rows,
       count(*) FILTER (fault = 'orphan') AS orphan_rows,
       count(*) FILTER (fault = 'key_stored') AS key_stored_rows,
       count(*) FILTER (fault = 'duplicate') AS duplicate_rows,
       count(fault) = 0 AS accepted,
       size + if(accepted, count(row_id), 0) AS stored_rows,
       total + if(accepted, coalesce(sum(control), 0), 0) AS control_total
FROM opening s CROSS JOIN (VALUES (1), (2)) attempts(attempt)
LEFT JOIN offers o ON o.table_name = s.table_name AND (attempt = 1 OR fault IS NULL)
WHERE attempt = 1 OR s.table_name IN (SELECT table_name FROM offers WHERE fault IS NOT NULL)
GROUP BY s.table_name, attempt, size, total
