SELECT 'chartevents.value' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(CASE WHEN regexp_full_match(trim(value, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value, ' ' || chr(9)) AS DOUBLE) END) AS BIGINT) AS numeric_rows,
  count(CASE WHEN regexp_full_match(trim(value, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value, ' ' || chr(9)) AS DOUBLE) END) / count(*) AS share,
  count(CASE WHEN regexp_full_match(trim(value, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value, ' ' || chr(9)) AS DOUBLE) END) / count(*) > 0.01 AS is_numeric
FROM chartevents
UNION ALL
SELECT 'labevents.value' AS column_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(CASE WHEN regexp_full_match(trim(value, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value, ' ' || chr(9)) AS DOUBLE) END) AS BIGINT) AS numeric_rows,
  count(CASE WHEN regexp_full_match(trim(value, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value, ' ' || chr(9)) AS DOUBLE) END) / count(*) AS share,
  count(CASE WHEN regexp_full_match(trim(value, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(value, ' ' || chr(9)) AS DOUBLE) END) / count(*) > 0.01 AS is_numeric
FROM labevents
