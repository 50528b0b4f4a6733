WITH $counted_changes
SELECT policy_id, coalesce(new_status, status) AS status, change_id
FROM (FROM policies ANTI JOIN policy_removals USING (policy_id))
LEFT JOIN counted_changes USING (policy_id)
QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY utc_time DESC, change_id DESC) = 1
