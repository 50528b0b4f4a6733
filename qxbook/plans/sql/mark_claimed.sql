SELECT *, status IS DISTINCT FROM previous_status AS changed
FROM (SELECT policy_id, p.status AS previous_status,
             if(policy_id IN (SELECT policy_id FROM claims), 'Claimed', p.status) AS status
      FROM policies p)
