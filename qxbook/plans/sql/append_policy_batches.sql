WITH RECURSIVE $policy_rows,
batches AS (
    SELECT batch_id, count(*) AS row_count, count(*) FILTER (NOT is_valid) AS invalid_rows,
           CASE WHEN NOT bool_and(is_valid) THEN 'invalid_row'
                WHEN count(DISTINCT policy_id) < count(*) THEN 'duplicate_in_batch'
                WHEN bool_or(policy_id IN (SELECT policy_id FROM policies)) THEN 'key_stored'
           END AS fault
    FROM policy_rows
    GROUP BY batch_id),
shared_keys AS (
    SELECT batch_id, policy_id
    FROM policy_rows JOIN batches USING (batch_id)
    WHERE fault IS NULL
    QUALIFY count(*) OVER (PARTITION BY policy_id) > 1),
queue AS MATERIALIZED (
    SELECT batch_id, list(policy_id) AS wanted, row_number() OVER (ORDER BY batch_id) AS turn
    FROM shared_keys
    GROUP BY batch_id),
replay AS (
    SELECT 0::BIGINT AS turn, NULL::BIGINT AS batch_id, false AS beaten, []::VARCHAR[] AS taken
    UNION ALL
    SELECT q.turn, q.batch_id, list_has_any(taken, wanted),
           if(list_has_any(taken, wanted), taken, taken || wanted)
    FROM replay r JOIN queue q ON q.turn = r.turn + 1)
SELECT batch_id, coalesce(fault, if(beaten, 'key_in_earlier_batch', 'accepted')) AS outcome,
       row_count, invalid_rows
FROM batches LEFT JOIN replay USING (batch_id)
