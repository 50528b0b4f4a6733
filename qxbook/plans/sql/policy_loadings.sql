WITH $banded_policies, $rated
SELECT policy_id, risk_class, annual_premium AS office_premium,
       qx * sum_assured AS net_pure_premium, office_premium - net_pure_premium AS loading,
       loading / office_premium AS margin
FROM rated
