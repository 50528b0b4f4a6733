WITH compared AS (
    SELECT l.age, l.gender, l.is_smoker, l.qx, unnest([
        if(min(o.age) FILTER (o.is_smoker = l.is_smoker AND o.age > l.age) > l.age + 1,
           'gap_after', NULL),
        if(bool_or(o.is_smoker = l.is_smoker AND o.age = l.age - 1 AND l.qx < o.qx),
           'falls_with_age', NULL),
        if(bool_or(l.is_smoker AND NOT o.is_smoker AND o.age = l.age AND l.qx < o.qx),
           'smoker_lighter', NULL)]) AS finding
    FROM mortality_life_table l JOIN mortality_life_table o USING (gender)
    GROUP BY l.age, l.gender, l.is_smoker, l.qx)
SELECT age, gender, is_smoker, finding, qx,
       (SELECT count(*) FROM policies p
        WHERE (holder_age, holder_gender, p.is_smoker) = (c.age, c.gender, c.is_smoker))
           AS policy_count
FROM compared c
WHERE finding IS NOT NULL
