WITH $banded_policies, $rated
SELECT policy_id, if(total = 0, 0, var_claim / total) AS variance_share,
       variance_share * 2.576 * sqrt(total) AS allocated_capital,
       (annual_premium - sum_assured * qx - 120) / nullif(allocated_capital, 0) AS return_on_capital
FROM (SELECT *, sum(var_claim) OVER () AS total FROM rated WHERE status = 'Active')
