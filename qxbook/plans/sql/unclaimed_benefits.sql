WITH $banded_policies, $counted_changes,
book AS (
    SELECT *, count(*) OVER (PARTITION BY life) AS life_policies
    FROM (SELECT *, [name_key, holder_age::TEXT, holder_gender, if(name_key = '', policy_id, '')]
                    AS life
          FROM banded_policies)),
evidence AS (
    SELECT life, accident_date AS death_date, policy_id AS evidence_policy_id
    FROM (SELECT policy_id, accident_date FROM claims
          UNION SELECT policy_id, accident_date FROM death_notices WHERE accident_date IS NOT NULL)
    JOIN book USING (policy_id)
    QUALIFY row_number() OVER (PARTITION BY life ORDER BY accident_date, policy_id) = 1),
owed AS (
    SELECT b.policy_id, death_date, evidence_policy_id, life_policies, sum_assured,
           coalesce(c.new_status, 'Active') AS status_at_death
    FROM book b JOIN evidence USING (life)
    LEFT JOIN counted_changes c ON c.policy_id = b.policy_id AND c.utc_time < death_date
    WHERE b.policy_id NOT IN (SELECT policy_id FROM claims)
    QUALIFY row_number() OVER (
        PARTITION BY b.policy_id ORDER BY c.utc_time DESC, c.change_id DESC) = 1)
SELECT * EXCLUDE (sum_assured), if(status_at_death = 'Active', sum_assured, 0) AS benefit_due
FROM owed
