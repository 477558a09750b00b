WITH bounds AS (
  SELECT subject_id, hadm_id, CAST(min(admittime) AS DATE) AS admit_date,
         greatest(date_diff('day', CAST(min(admittime) AS DATE),
                  CAST(coalesce(arg_min_null(dischtime, admittime), min(admittime)) AS DATE)), 0) AS last_day
  FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
  GROUP BY subject_id, hadm_id)
SELECT 'chartevents' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM bounds b WHERE b.subject_id = e.subject_id AND b.hadm_id = e.hadm_id)) AS BIGINT) AS orphan_rows
FROM chartevents e
UNION ALL
SELECT 'labevents' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM bounds b WHERE b.subject_id = e.subject_id AND b.hadm_id = e.hadm_id)) AS BIGINT) AS orphan_rows
FROM labevents e
UNION ALL
SELECT 'prescriptions' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM bounds b WHERE b.subject_id = e.subject_id AND b.hadm_id = e.hadm_id)) AS BIGINT) AS orphan_rows
FROM prescriptions e
UNION ALL
SELECT 'icustays' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM bounds b WHERE b.subject_id = e.subject_id AND b.hadm_id = e.hadm_id)) AS BIGINT) AS orphan_rows
FROM icustays e
UNION ALL
SELECT 'diagnoses_icd' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM bounds b WHERE b.subject_id = e.subject_id AND b.hadm_id = e.hadm_id)) AS BIGINT) AS orphan_rows
FROM diagnoses_icd e
UNION ALL
SELECT 'procedures_icd' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM bounds b WHERE b.subject_id = e.subject_id AND b.hadm_id = e.hadm_id)) AS BIGINT) AS orphan_rows
FROM procedures_icd e
UNION ALL
SELECT 'drgcodes' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM bounds b WHERE b.subject_id = e.subject_id AND b.hadm_id = e.hadm_id)) AS BIGINT) AS orphan_rows
FROM drgcodes e
UNION ALL
SELECT 'transfers' AS table_name, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM bounds b WHERE b.subject_id = e.subject_id AND b.hadm_id = e.hadm_id)) AS BIGINT) AS orphan_rows
FROM transfers e
