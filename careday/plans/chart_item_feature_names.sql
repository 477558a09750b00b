WITH miss AS (
  SELECT itemid, CAST(count(*) AS BIGINT) AS total_count, CAST(count(*) FILTER (WHERE (valuenum IS NOT NULL OR coalesce(trim(value, ' ' || chr(9)) NOT IN ('', '___', 'NaN', 'nan', 'None', 'none'), false))) AS BIGINT) AS present_count
  FROM chartevents GROUP BY itemid),
missing AS (
  SELECT itemid, total_count, present_count, total_count - present_count AS missing_count,
         present_count / total_count AS present_fraction FROM miss),
items AS (SELECT DISTINCT itemid FROM d_items WHERE lower(trim(linksto, ' ' || chr(9))) = 'chartevents' AND itemid IS NOT NULL EXCEPT SELECT itemid FROM missing WHERE present_fraction < 0.5),
d AS (SELECT d_items.itemid, regexp_replace(coalesce(abbreviation, ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS abbr, regexp_replace(coalesce(label, ''), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS lab FROM d_items JOIN items USING (itemid)),
s AS (
  SELECT itemid, substring(regexp_replace(regexp_replace(regexp_replace(CASE WHEN abbr <> '' THEN abbr ELSE lab END,
         '[\s\p{Z}]+', '_', 'g'), '[^\p{L}\p{N}_-]', '', 'g'), '_+', '_', 'g'), 1, 80) AS s FROM d),
b AS (SELECT itemid, CASE WHEN s = '' THEN 'item_' || CAST(itemid AS VARCHAR) ELSE s END AS base FROM s)
SELECT itemid, 'chartevents_' || CASE WHEN row_number() OVER (PARTITION BY base ORDER BY itemid) = 1 THEN base
                            ELSE base || '__' || CAST(itemid AS VARCHAR) END AS feature_name
FROM b
