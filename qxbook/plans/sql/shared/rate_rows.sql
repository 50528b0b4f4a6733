-- Each delivered rate once, converted, and whether it is valid.
SELECT *, coalesce(
           age IS NOT NULL AND gender IN ('Male', 'Female') AND is_smoker IS NOT NULL
           AND qx BETWEEN 0 AND 1 AND ex >= 0, false) AS is_valid
FROM (SELECT DISTINCT row_id,
             try_cast(regexp_extract(f.age, '^-?[0-9]{1,9}\z') AS INT) AS age,
             gender,
             CASE WHEN f.is_smoker IN ('0', 'false', '1', 'true')
                  THEN f.is_smoker IN ('1', 'true') END AS is_smoker,
             try_cast(regexp_extract(f.qx, '^-?[0-9]{1,9}(\.[0-9]+)?\z') AS DOUBLE) AS qx,
             try_cast(regexp_extract(f.ex, '^-?[0-9]{1,9}(\.[0-9]+)?\z') AS DOUBLE) AS ex,
             f AS delivered
      FROM rate_feed f)
