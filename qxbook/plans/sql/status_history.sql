WITH $counted_changes,
instants AS (
    SELECT * FROM counted_changes SEMI JOIN policies USING (policy_id)
    QUALIFY change_id = max(change_id) OVER (PARTITION BY policy_id, utc_time)),
openings AS (
    SELECT * FROM instants
    QUALIFY new_status IS DISTINCT FROM
            lag(new_status) OVER (PARTITION BY policy_id ORDER BY utc_time))
SELECT policy_id, (row_number() OVER in_time)::INT AS period_no, new_status AS status,
       utc_time AS valid_from, lead(utc_time) OVER in_time AS valid_to, change_id
FROM openings
WINDOW in_time AS (PARTITION BY policy_id ORDER BY utc_time)
