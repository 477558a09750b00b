WITH a AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id, hadm_id ORDER BY admittime) AS k
  FROM (SELECT DISTINCT * FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL)),
r AS (SELECT * REPLACE (coalesce(dischtime, admittime) AS dischtime) FROM a WHERE k = 1)
SELECT subject_id, hadm_id,
       CAST(unnest(generate_series(0, greatest(date_diff('day', CAST(admittime AS DATE), CAST(dischtime AS DATE)), 0))) AS BIGINT) AS day_index,
       admittime, dischtime, deathtime, admission_type, admit_provider_id, admission_location, discharge_location, insurance, language, marital_status, race, edregtime, edouttime, hospital_expire_flag
FROM r
