WITH icu AS (SELECT *, row_number() OVER () AS rn FROM icustays),
bounds AS (
  SELECT subject_id, hadm_id, CAST(min(admittime) AS DATE) AS admit_date,
         greatest(date_diff('day', CAST(min(admittime) AS DATE),
                  CAST(coalesce(arg_min_null(dischtime, admittime), min(admittime)) AS DATE)), 0) AS last_day
  FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
  GROUP BY subject_id, hadm_id),
spine AS (
  SELECT subject_id, hadm_id, CAST(unnest(generate_series(0, last_day)) AS BIGINT) AS day_index
  FROM bounds),
m AS (
  SELECT s.subject_id, s.hadm_id, s.day_index, i.*  EXCLUDE (subject_id, hadm_id)
  FROM spine s JOIN bounds b USING (subject_id, hadm_id)
  JOIN icu i ON i.subject_id = s.subject_id AND i.hadm_id = s.hadm_id
  WHERE i.intime IS NOT NULL
    AND b.admit_date + CAST(s.day_index AS INTEGER) BETWEEN CAST(i.intime AS DATE) AND CAST(coalesce(i.outtime, i.intime) AS DATE))
SELECT subject_id, hadm_id, day_index,
  first(stay_id ORDER BY intime, rn) FILTER (WHERE stay_id IS NOT NULL) AS stay_id,
  first(first_careunit ORDER BY intime, rn) FILTER (WHERE first_careunit IS NOT NULL) AS first_careunit,
  first(last_careunit ORDER BY intime, rn) FILTER (WHERE last_careunit IS NOT NULL) AS last_careunit,
  first(intime ORDER BY intime, rn) FILTER (WHERE intime IS NOT NULL) AS icustays_intime,
  first(coalesce(outtime, intime) ORDER BY intime, rn) FILTER (WHERE coalesce(outtime, intime) IS NOT NULL) AS icustays_outtime,
  first(los ORDER BY intime, rn) FILTER (WHERE los IS NOT NULL) AS los
FROM m GROUP BY subject_id, hadm_id, day_index
