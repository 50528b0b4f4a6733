-- levenshtein counts bytes, so it only narrows the pairs; the lambda decides by characters.
WITH RECURSIVE $banded_policies,
spellings AS (
    SELECT name_key, holder_age, holder_gender, min(policy_id) AS node
    FROM banded_policies
    WHERE name_key != ''
    GROUP BY name_key, holder_age, holder_gender),
pairs AS MATERIALIZED (
    SELECT a.node AS one, b.node AS other, a.name_key AS longer, b.name_key AS shorter
    FROM spellings a JOIN spellings b USING (holder_age, holder_gender)
    WHERE length(a.name_key) - length(b.name_key) IN (0, 1) AND a.node != b.node
      AND (length(b.name_key) = 1 OR left(a.name_key, 1) = left(b.name_key, 1)
           OR right(a.name_key, 1) = right(b.name_key, 1))
      AND levenshtein(a.name_key, b.name_key) <= 4),
links AS MATERIALIZED (
    SELECT unnest([one, other]) AS node, unnest([other, one]) AS neighbour
    FROM pairs
    WHERE list_bool_or(list_transform(range(length(longer)), lambda i:
        left(longer, i) = left(shorter, i)
        AND substr(longer, i + 2) = substr(shorter, i + 2 - length(longer) + length(shorter))))),
reachable AS (
    SELECT node AS origin, node FROM spellings
    UNION
    SELECT origin, neighbour FROM reachable JOIN links USING (node)),
lives AS (SELECT origin AS node, min(node) AS lowest FROM reachable GROUP BY origin)
SELECT policy_id, coalesce(lowest, policy_id) AS life_id,
       count(*) OVER life AS life_policies, sum(sum_assured) OVER life AS life_cover
FROM banded_policies
LEFT JOIN spellings USING (name_key, holder_age, holder_gender)
LEFT JOIN lives USING (node)
WINDOW life AS (PARTITION BY coalesce(lowest, policy_id))
