WITH bounds AS (
  SELECT subject_id, hadm_id, CAST(min(admittime) AS DATE) AS admit_date,
         greatest(date_diff('day', CAST(min(admittime) AS DATE),
                  CAST(coalesce(arg_min_null(dischtime, admittime), min(admittime)) AS DATE)), 0) AS last_day
  FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
  GROUP BY subject_id, hadm_id),
spine AS (
  SELECT subject_id, hadm_id, CAST(unnest(generate_series(0, last_day)) AS BIGINT) AS day_index
  FROM bounds),
pdict AS (
  SELECT code, arg_max_null(long_title, rn) AS title
  FROM (SELECT trim(icd_code, ' ' || chr(9)) AS code, long_title, row_number() OVER () AS rn FROM d_icd_procedures)
  GROUP BY code),
pr AS (SELECT *, row_number() OVER () AS rn FROM procedures_icd),
pp AS (SELECT e.*, greatest(coalesce(date_diff('day', b.admit_date, CAST(e.chartdate AS DATE)), 0), 0) AS day_index
  FROM pr e JOIN bounds b USING (subject_id, hadm_id)
  WHERE greatest(coalesce(date_diff('day', b.admit_date, CAST(e.chartdate AS DATE)), 0), 0) <= b.last_day AND TRUE),
pc AS (
  SELECT subject_id, hadm_id, day_index, count(*) AS n, max(chartdate) AS last_dt
  FROM pp GROUP BY ALL),
pcodes AS (
  SELECT DISTINCT subject_id, hadm_id, day_index, trim(icd_code, ' ' || chr(9)) AS code FROM pp
  WHERE trim(icd_code, ' ' || chr(9)) NOT IN ('', 'nan', 'None')),
pl AS (
  SELECT subject_id, hadm_id, day_index, string_agg(pcodes.code, ';' ORDER BY pcodes.code) AS proc_codes,
    string_agg(d.title, ';' ORDER BY pcodes.code) FILTER (WHERE d.title IS NOT NULL AND d.title <> '') AS proc_titles
  FROM pcodes LEFT JOIN pdict d ON d.code = pcodes.code GROUP BY ALL),
procd AS (
  SELECT s.subject_id, s.hadm_id, s.day_index, CAST(coalesce(pc.n, 0) AS BIGINT) AS proc_count,
    pc.last_dt AS last_proc_charttime, coalesce(pl.proc_codes, '') AS proc_codes, coalesce(pl.proc_titles, '') AS proc_titles
  FROM spine s LEFT JOIN pc USING (subject_id, hadm_id, day_index) LEFT JOIN pl USING (subject_id, hadm_id, day_index)),
pu AS (
  SELECT subject_id, hadm_id, string_agg(DISTINCT c, ';' ORDER BY c) AS proc_codes, CAST(count(DISTINCT c) AS BIGINT) AS n_codes
  FROM (SELECT subject_id, hadm_id, unnest(string_split(proc_codes, ';')) AS c FROM procd WHERE proc_codes <> '')
  WHERE c <> '' GROUP BY ALL)
SELECT * FROM pu
