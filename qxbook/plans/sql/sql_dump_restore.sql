-- A line's shape is the line with each quoted text emptied. The inserts stand in for the feeds,
-- whose validity rules they share.
WITH statements AS (
    SELECT line_no AS row_id, line_text,
           regexp_replace(line_text, '''([^'']|'''')*''', '''''', 'g') AS shape,
           list_transform(
               regexp_extract_all(regexp_extract(line_text, '(?s)(VALUES \(|id = )(.*)', 2),
                                  '''([^'']|'''')*''|[^, );]+'),
               lambda t: if(t LIKE '''%', replace(t[2:-2], '''''', ''''), nullif(t, 'NULL'))) AS v
    FROM dump_lines),
policy_feed AS (
    SELECT row_id, 0 AS batch_id, 0 AS sent_at, v[1] AS policy_id, v[2] AS holder_name,
           v[3] AS holder_age, v[4] AS holder_gender, v[5] AS is_smoker, v[6] AS sum_assured,
           v[7] AS annual_premium, v[8] AS risk_class, if(len(v) = 8, '', v[9]) AS status
    FROM statements
    WHERE regexp_full_match(shape,
        'INSERT INTO policies \(policy_id, holder_name, holder_age, holder_gender, is_smoker, '
        || 'sum_assured, annual_premium, risk_class(, status)?\) '
        || 'VALUES \('''', '''', [\w.-]+, ''''(, [\w.-]+){3}, ''''(, ''''|, NULL)?\);')
      AND len(v) = if(shape LIKE '%, status)%', 9, 8)),
claim_feed AS (
    SELECT row_id, v[1] AS claim_id, v[2] AS policy_id, v[3] AS claim_amount,
           v[4] AS accident_date, v[5] AS report_delay_days
    FROM statements
    WHERE regexp_full_match(shape,
        'INSERT INTO claims \(claim_id, policy_id, claim_amount, accident_date, '
        || 'report_delay_days\) VALUES \('''', '''', [\w.-]+, '''', [\w.-]+\);')),
updates AS (
    SELECT row_id, v[1] AS policy_id
    FROM statements
    WHERE starts_with(line_text, 'UPDATE policies SET status = ''Claimed'' ')
      AND shape = 'UPDATE policies SET status = '''' WHERE policy_id = '''';'),
$policy_rows, $claim_rows,
book AS (
    SELECT * FROM policy_rows
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY policy_id ORDER BY row_id) = 1),
booked AS (
    SELECT c.* FROM claim_rows c JOIN book b USING (policy_id)
    WHERE c.is_valid AND b.row_id < c.row_id
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY c.row_id) = 1)
SELECT policy_id, holder_name, holder_age, holder_gender, is_smoker, sum_assured, annual_premium,
       risk_class,
       if(EXISTS (FROM updates u WHERE u.policy_id = b.policy_id AND u.row_id > b.row_id),
          'Claimed', status) AS status,
       (SELECT count(*) FROM booked c WHERE c.policy_id = b.policy_id) AS claim_count,
       (SELECT coalesce(sum(claim_amount), 0) FROM booked c WHERE c.policy_id = b.policy_id)
           AS claim_total
FROM book b
