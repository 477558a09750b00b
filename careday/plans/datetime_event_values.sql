WITH t AS (SELECT *, lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS v FROM datetimeevents)
SELECT * EXCLUDE (v), CASE
  WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2}([t ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?') THEN TRY_CAST(replace(v, 't', ' ') AS TIMESTAMP)
  WHEN regexp_full_match(v, '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime(v, '%m/%d/%Y %H:%M')
  WHEN regexp_full_match(v, '\d{2}/\d{2}/\d{4}') THEN try_strptime(v, '%m/%d/%Y')
  WHEN regexp_full_match(v, '\d{2}-[a-z]{3}-\d{4}') THEN try_strptime(v, '%d-%b-%Y') END AS value_time
FROM t
