WITH $banded_policies, $rated, $counted_changes,
turns AS (
    SELECT policy_id, utc_time, change_id, new_status, utc_time::DATE + 1 AS since
    FROM counted_changes
    UNION ALL
    SELECT policy_id, '-infinity', 0, 'Active', DATE '0001-01-01' FROM policies),
periods AS (
    SELECT *, lead(since - 1) OVER (PARTITION BY policy_id ORDER BY utc_time, change_id) AS until
    FROM turns),
deaths AS (SELECT policy_id, min(accident_date) AS died_on FROM claims GROUP BY policy_id),
exposure AS (
    SELECT *, greatest(since, make_date(calendar_year, 1, 1)) AS first_day,
           least(until, died_on, make_date(calendar_year, 12, 31)) AS last_day
    FROM (SELECT *, unnest([2023, 2024, 2025]) AS calendar_year FROM periods)
    JOIN rated USING (policy_id)
    LEFT JOIN deaths USING (policy_id)
    WHERE new_status = 'Active')
SELECT calendar_year, age_cohort, count(DISTINCT policy_id) AS policy_count,
       sum(last_day - first_day + 1)::BIGINT AS exposed_days,
       sum(qx * (last_day - first_day + 1) / 365.25) AS expected_deaths,
       count(*) FILTER (died_on BETWEEN first_day AND last_day) AS actual_deaths
FROM exposure
WHERE first_day <= last_day
GROUP BY calendar_year, age_cohort
