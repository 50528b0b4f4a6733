-- Policies with their report labels and name key.
SELECT *,
       CASE WHEN holder_age < 20 OR holder_age >= 65 THEN '65+'
            WHEN holder_age >= 50 THEN '50-64'
            WHEN holder_age >= 35 THEN '35-49'
            ELSE '20-34' END AS age_cohort,
       if(is_smoker, 'Smoker', 'Non-Smoker') AS smoking_status,
       status IS NOT DISTINCT FROM 'Claimed' AS died,
       trim(regexp_replace(lower(holder_name), ' +', ' ', 'g'), ' ') AS name_key
FROM policies
