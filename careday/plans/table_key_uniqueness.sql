SELECT 'admissions' AS table_name, 'subject_id,hadm_id' AS key_columns, CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT subject_id, hadm_id FROM admissions WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL)) AS BIGINT) AS distinct_keys,
  count(*) = (SELECT count(*) FROM (SELECT DISTINCT subject_id, hadm_id FROM admissions WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL))
    AND count(*) FILTER (WHERE NOT (subject_id IS NOT NULL AND hadm_id IS NOT NULL)) = 0 AS "unique"
FROM admissions
UNION ALL
SELECT 'icustays' AS table_name, 'stay_id' AS key_columns, CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT stay_id FROM icustays WHERE stay_id IS NOT NULL)) AS BIGINT) AS distinct_keys,
  count(*) = (SELECT count(*) FROM (SELECT DISTINCT stay_id FROM icustays WHERE stay_id IS NOT NULL))
    AND count(*) FILTER (WHERE NOT (stay_id IS NOT NULL)) = 0 AS "unique"
FROM icustays
UNION ALL
SELECT 'transfers' AS table_name, 'transfer_id' AS key_columns, CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT transfer_id FROM transfers WHERE transfer_id IS NOT NULL)) AS BIGINT) AS distinct_keys,
  count(*) = (SELECT count(*) FROM (SELECT DISTINCT transfer_id FROM transfers WHERE transfer_id IS NOT NULL))
    AND count(*) FILTER (WHERE NOT (transfer_id IS NOT NULL)) = 0 AS "unique"
FROM transfers
UNION ALL
SELECT 'labevents' AS table_name, 'labevent_id' AS key_columns, CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT labevent_id FROM labevents WHERE labevent_id IS NOT NULL)) AS BIGINT) AS distinct_keys,
  count(*) = (SELECT count(*) FROM (SELECT DISTINCT labevent_id FROM labevents WHERE labevent_id IS NOT NULL))
    AND count(*) FILTER (WHERE NOT (labevent_id IS NOT NULL)) = 0 AS "unique"
FROM labevents
UNION ALL
SELECT 'd_items' AS table_name, 'itemid' AS key_columns, CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT itemid FROM d_items WHERE itemid IS NOT NULL)) AS BIGINT) AS distinct_keys,
  count(*) = (SELECT count(*) FROM (SELECT DISTINCT itemid FROM d_items WHERE itemid IS NOT NULL))
    AND count(*) FILTER (WHERE NOT (itemid IS NOT NULL)) = 0 AS "unique"
FROM d_items
UNION ALL
SELECT 'd_icd_diagnoses' AS table_name, 'icd_code,icd_version' AS key_columns, CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT icd_code, icd_version FROM d_icd_diagnoses WHERE icd_code IS NOT NULL AND icd_version IS NOT NULL)) AS BIGINT) AS distinct_keys,
  count(*) = (SELECT count(*) FROM (SELECT DISTINCT icd_code, icd_version FROM d_icd_diagnoses WHERE icd_code IS NOT NULL AND icd_version IS NOT NULL))
    AND count(*) FILTER (WHERE NOT (icd_code IS NOT NULL AND icd_version IS NOT NULL)) = 0 AS "unique"
FROM d_icd_diagnoses
UNION ALL
SELECT 'd_icd_procedures' AS table_name, 'icd_code,icd_version' AS key_columns, CAST(count(*) AS BIGINT) AS rows,
  CAST((SELECT count(*) FROM (SELECT DISTINCT icd_code, icd_version FROM d_icd_procedures WHERE icd_code IS NOT NULL AND icd_version IS NOT NULL)) AS BIGINT) AS distinct_keys,
  count(*) = (SELECT count(*) FROM (SELECT DISTINCT icd_code, icd_version FROM d_icd_procedures WHERE icd_code IS NOT NULL AND icd_version IS NOT NULL))
    AND count(*) FILTER (WHERE NOT (icd_code IS NOT NULL AND icd_version IS NOT NULL)) = 0 AS "unique"
FROM d_icd_procedures
