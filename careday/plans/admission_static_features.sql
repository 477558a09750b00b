WITH dict AS (
  SELECT code, icd_version, arg_max_null(long_title, rn) AS long_title
  FROM (SELECT upper(trim(replace(icd_code, '.', ''), ' ' || chr(9))) AS code, icd_version, long_title, row_number() OVER () AS rn FROM d_icd_diagnoses)
  GROUP BY code, icd_version),
codes AS (
  SELECT DISTINCT upper(trim(replace(icd_code, '.', ''), ' ' || chr(9))) AS norm_code, icd_version FROM diagnoses_icd
  WHERE icd_code IS NOT NULL AND upper(trim(replace(icd_code, '.', ''), ' ' || chr(9))) <> ''),
cand AS (
  SELECT norm_code, icd_version, 0 AS prio, norm_code AS c FROM codes
  UNION ALL SELECT norm_code, icd_version, 1, ltrim(norm_code, '0') FROM codes
  UNION ALL SELECT norm_code, icd_version, 2, lpad(norm_code, 3, '0') FROM codes
    WHERE regexp_full_match(norm_code, '[0-9]+') AND length(norm_code) < 3
  UNION ALL SELECT norm_code, icd_version, 3, lpad(norm_code, 4, '0') FROM codes
    WHERE regexp_full_match(norm_code, '[0-9]+') AND length(norm_code) < 4
  UNION ALL SELECT norm_code, icd_version, 4, lpad(norm_code, 5, '0') FROM codes
    WHERE regexp_full_match(norm_code, '[0-9]+') AND length(norm_code) < 5),
hit AS (
  SELECT cand.norm_code, cand.icd_version, min(prio) AS prio FROM cand
  JOIN dict ON dict.code = cand.c AND dict.icd_version = cand.icd_version
  GROUP BY ALL),
lookup AS (
  SELECT codes.norm_code, codes.icd_version, hit.prio IS NOT NULL AS found,
    (SELECT d.long_title FROM cand c2 JOIN dict d ON d.code = c2.c AND d.icd_version = c2.icd_version
     WHERE c2.norm_code = codes.norm_code AND c2.icd_version = codes.icd_version AND c2.prio = hit.prio LIMIT 1) AS long_title
  FROM codes LEFT JOIN hit ON hit.norm_code = codes.norm_code AND hit.icd_version IS NOT DISTINCT FROM codes.icd_version),
bounds AS (
  SELECT subject_id, hadm_id, CAST(min(admittime) AS DATE) AS admit_date,
         greatest(date_diff('day', CAST(min(admittime) AS DATE),
                  CAST(coalesce(arg_min_null(dischtime, admittime), min(admittime)) AS DATE)), 0) AS last_day
  FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
  GROUP BY subject_id, hadm_id),
dx AS (
  SELECT subject_id, hadm_id, seq_num, icd_version, upper(trim(replace(icd_code, '.', ''), ' ' || chr(9))) AS norm_code, row_number() OVER () AS rn
  FROM diagnoses_icd),
f AS (
  SELECT dx.*, l.long_title FROM dx
  JOIN bounds b USING (subject_id, hadm_id)
  LEFT JOIN lookup l ON l.norm_code = dx.norm_code AND l.icd_version IS NOT DISTINCT FROM dx.icd_version
  WHERE dx.norm_code IS NOT NULL AND dx.norm_code <> ''),
g AS (
  SELECT subject_id, hadm_id,
    list(norm_code ORDER BY coalesce(seq_num, 99999), rn) AS codes,
    list(long_title ORDER BY coalesce(seq_num, 99999), rn) AS titles
  FROM f GROUP BY subject_id, hadm_id),
diag AS (
  SELECT subject_id, hadm_id, CAST(len(codes) AS BIGINT) AS diag_n, array_to_string(codes, ';') AS diag_codes,
    array_to_string(list_transform(titles, lambda x: coalesce(x, '<NA>')), ';') AS diag_descs,
    codes[1] AS primary_diag_code, titles[1] AS primary_diag_desc,
    codes[1] AS diag_1_code, codes[2] AS diag_2_code, codes[3] AS diag_3_code, codes[4] AS diag_4_code, codes[5] AS diag_5_code,
    titles[1] AS diag_1_desc, titles[2] AS diag_2_desc, titles[3] AS diag_3_desc, titles[4] AS diag_4_desc, titles[5] AS diag_5_desc
  FROM g),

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
  WHERE c <> '' GROUP BY ALL),
dr AS (SELECT *, row_number() OVER () AS rn,
            CASE WHEN drg_type = 'APR' THEN 2 WHEN drg_type = 'HCFA' THEN 1 ELSE 0 END AS prio FROM drgcodes),
drg AS (
  SELECT subject_id, hadm_id, max(drg_severity) AS drg_severity_max, max(drg_mortality) AS drg_mortality_max,
    first(drg_type ORDER BY drg_severity DESC NULLS LAST, drg_mortality DESC NULLS LAST, prio DESC, rn) AS drg_type_chosen,
    first(drg_code ORDER BY drg_severity DESC NULLS LAST, drg_mortality DESC NULLS LAST, prio DESC, rn) AS drg_code_chosen,
    first(description ORDER BY drg_severity DESC NULLS LAST, drg_mortality DESC NULLS LAST, prio DESC, rn) AS drg_description_chosen,
    first(drg_severity ORDER BY drg_severity DESC NULLS LAST, drg_mortality DESC NULLS LAST, prio DESC, rn) AS drg_severity_chosen,
    first(drg_mortality ORDER BY drg_severity DESC NULLS LAST, drg_mortality DESC NULLS LAST, prio DESC, rn)
      FILTER (WHERE drg_mortality IS NOT NULL) AS drg_mortality_chosen
  FROM dr JOIN bounds USING (subject_id, hadm_id) GROUP BY subject_id, hadm_id)
SELECT b.subject_id, b.hadm_id, diag.diag_n, diag.primary_diag_code, pu.proc_codes, pu.n_codes,
       drg.drg_code_chosen, drg.drg_severity_max
FROM bounds b LEFT JOIN diag USING (subject_id, hadm_id) LEFT JOIN pu USING (subject_id, hadm_id)
LEFT JOIN drg USING (subject_id, hadm_id)
