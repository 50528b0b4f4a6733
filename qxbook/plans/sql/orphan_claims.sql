SELECT * FROM claims ANTI JOIN policies USING (policy_id)
