WITH $counted_changes
SELECT claim_id, c.policy_id,
       if(p.policy_id IS NULL, NULL, coalesce(new_status, 'Active')) AS status_at_death, change_id,
       (accident_date - utc_time::DATE)::INT AS days_since_change,
       status_at_death IS NOT DISTINCT FROM 'Active' AS in_force
FROM claims c
LEFT JOIN policies p ON p.policy_id = c.policy_id
LEFT JOIN counted_changes s ON s.policy_id = p.policy_id AND utc_time < accident_date::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY utc_time DESC, change_id DESC) = 1
