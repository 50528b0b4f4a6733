WITH $banded_policies, $rated
SELECT policy_id, qx, sum_assured * qx AS expected_claim, var_claim,
       if(died, sum_assured, 0) AS actual_claim, died::INT AS actual_claim_count
FROM rated
