WITH miss AS (
  SELECT itemid, CAST(count(*) AS BIGINT) AS total_count, CAST(count(*) FILTER (WHERE (valuenum IS NOT NULL OR coalesce(trim(value, ' ' || chr(9)) NOT IN ('', '___', 'NaN', 'nan', 'None', 'none'), false))) AS BIGINT) AS present_count
  FROM chartevents GROUP BY itemid),
missing AS (
  SELECT itemid, total_count, present_count, total_count - present_count AS missing_count,
         present_count / total_count AS present_fraction FROM miss)
SELECT * FROM missing
