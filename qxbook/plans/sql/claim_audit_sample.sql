WITH in_cents AS (
    SELECT *, year(accident_date)::INT AS accident_year,
           (claim_amount::VARCHAR::DECIMAL(30, 2) * 100)::HUGEINT AS cents
    FROM claims),
laid_out AS (
    SELECT *, sum(cents) OVER (PARTITION BY accident_year ORDER BY accident_date, claim_id) AS stop
    FROM in_cents),
points AS (
    SELECT accident_year, (2 * unnest(range(1, 51)) - 1) * total // 100 AS point
    FROM (SELECT accident_year, sum(cents) AS total FROM in_cents GROUP BY accident_year))
SELECT claim_id, accident_year, policy_id, claim_amount, count(*)::INT AS hits
FROM laid_out JOIN points USING (accident_year)
WHERE point >= stop - cents AND point < stop
GROUP BY claim_id, accident_year, policy_id, claim_amount
