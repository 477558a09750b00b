WITH t AS (SELECT *, row_number() OVER () AS rn FROM transfers),
bounds AS (
  SELECT subject_id, hadm_id, CAST(min(admittime) AS DATE) AS admit_date,
         greatest(date_diff('day', CAST(min(admittime) AS DATE),
                  CAST(coalesce(arg_min_null(dischtime, admittime), min(admittime)) AS DATE)), 0) AS last_day
  FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
  GROUP BY subject_id, hadm_id),
x AS (
  SELECT t.*, b.last_day,
         greatest(date_diff('day', b.admit_date, CAST(t.intime AS DATE)), 0) AS lo,
         least(greatest(date_diff('day', b.admit_date, CAST(coalesce(t.outtime, t.intime) AS DATE)), 0), b.last_day) AS hi
  FROM t JOIN bounds b USING (subject_id, hadm_id)),
d AS (SELECT x.*, CAST(unnest(generate_series(lo, hi)) AS BIGINT) AS day_index FROM x WHERE lo <= hi)
SELECT subject_id, hadm_id, transfer_id, day_index FROM d
