-- The last valid delivered rate of each cell.
SELECT age, gender, is_smoker, qx, ex
FROM rate_rows
WHERE is_valid
QUALIFY row_number() OVER (PARTITION BY age, gender, is_smoker ORDER BY row_id DESC) = 1
