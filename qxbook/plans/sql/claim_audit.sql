WITH compared AS (
    SELECT policy_id, sum_assured, status IS NOT DISTINCT FROM 'Claimed' AS marked,
           count(claim_id) AS claim_count, coalesce(sum(claim_amount), 0) AS claim_total,
           bool_or(abs(claim_amount - sum_assured) > 0.005) AS differs
    FROM policies LEFT JOIN claims USING (policy_id)
    GROUP BY policy_id, sum_assured, status),
findings AS (
    SELECT *, unnest([if(marked AND claim_count = 0, 'no_claim', NULL),
                      if(NOT marked AND claim_count > 0, 'not_marked', NULL),
                      if(claim_count >= 2, 'several_claims', NULL),
                      if(differs, 'amount_differs', NULL)]) AS finding
    FROM compared)
SELECT policy_id, finding, sum_assured, claim_count, claim_total
FROM findings
WHERE finding IS NOT NULL
