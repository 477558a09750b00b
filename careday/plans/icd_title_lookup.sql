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
  FROM codes LEFT JOIN hit ON hit.norm_code = codes.norm_code AND hit.icd_version IS NOT DISTINCT FROM codes.icd_version)
SELECT norm_code, icd_version, found, long_title FROM lookup
