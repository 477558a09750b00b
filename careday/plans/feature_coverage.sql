WITH bounds AS (
  SELECT subject_id, hadm_id, CAST(min(admittime) AS DATE) AS admit_date,
         greatest(date_diff('day', CAST(min(admittime) AS DATE),
                  CAST(coalesce(arg_min_null(dischtime, admittime), min(admittime)) AS DATE)), 0) AS last_day
  FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
  GROUP BY subject_id, hadm_id),
spine AS (
  SELECT subject_id, hadm_id, CAST(unnest(generate_series(0, last_day)) AS BIGINT) AS day_index
  FROM bounds),
s_icu_daily AS (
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
),
s_vanco_daily AS (
    WITH bounds AS (
      SELECT subject_id, hadm_id, CAST(min(admittime) AS DATE) AS admit_date,
             greatest(date_diff('day', CAST(min(admittime) AS DATE),
                      CAST(coalesce(arg_min_null(dischtime, admittime), min(admittime)) AS DATE)), 0) AS last_day
      FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
      GROUP BY subject_id, hadm_id),
    lab AS (SELECT *, row_number() OVER () AS rn FROM labevents),
    v AS (
      SELECT *, coalesce(CASE WHEN regexp_full_match(replace(trim(value, ' ' || chr(9)), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(value, ' ' || chr(9)), ',', '') AS DOUBLE) END, valuenum) AS resolved FROM lab WHERE itemid = 610050),
    vp AS (SELECT e.*, greatest(coalesce(date_diff('day', b.admit_date, CAST(e.charttime AS DATE)), 0), 0) AS day_index
      FROM v e JOIN bounds b USING (subject_id, hadm_id)
      WHERE greatest(coalesce(date_diff('day', b.admit_date, CAST(e.charttime AS DATE)), 0), 0) <= b.last_day AND e.resolved IS NOT NULL),
    vr AS (SELECT *, row_number() OVER (PARTITION BY subject_id, hadm_id, day_index ORDER BY resolved DESC, rn) AS k FROM vp),
    vanco AS (
      SELECT subject_id, hadm_id, day_index, charttime AS all_vanco_charttime, value AS all_vanco_value,
             valuenum AS all_vanco_valuenum, valueuom AS all_vanco_valueuom, flag AS all_vanco_flag
      FROM vr WHERE k = 1)
    SELECT * FROM vanco
),
s_chart_item_daily AS (
    WITH miss AS (
      SELECT itemid, CAST(count(*) AS BIGINT) AS total_count, CAST(count(*) FILTER (WHERE (valuenum IS NOT NULL OR coalesce(trim(value, ' ' || chr(9)) NOT IN ('', '___', 'NaN', 'nan', 'None', 'none'), false))) AS BIGINT) AS present_count
      FROM chartevents GROUP BY itemid),
    missing AS (
      SELECT itemid, total_count, present_count, total_count - present_count AS missing_count,
             present_count / total_count AS present_fraction FROM miss),
    items AS (SELECT DISTINCT itemid FROM d_items WHERE lower(trim(linksto, ' ' || chr(9))) = 'chartevents' AND itemid IS NOT NULL EXCEPT SELECT itemid FROM missing WHERE present_fraction < 0.5),
    ce AS (SELECT *, row_number() OVER () AS rn FROM chartevents),
    bounds AS (
      SELECT subject_id, hadm_id, CAST(min(admittime) AS DATE) AS admit_date,
             greatest(date_diff('day', CAST(min(admittime) AS DATE),
                      CAST(coalesce(arg_min_null(dischtime, admittime), min(admittime)) AS DATE)), 0) AS last_day
      FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
      GROUP BY subject_id, hadm_id),
    p AS (SELECT e.*, greatest(coalesce(date_diff('day', b.admit_date, CAST(e.charttime AS DATE)), 0), 0) AS day_index
      FROM ce e JOIN bounds b USING (subject_id, hadm_id)
      WHERE greatest(coalesce(date_diff('day', b.admit_date, CAST(e.charttime AS DATE)), 0), 0) <= b.last_day AND e.itemid IN (SELECT itemid FROM items)),
    g AS (
      SELECT subject_id, hadm_id, day_index, itemid, max(coalesce(valuenum, CASE WHEN regexp_full_match(replace(trim(value, ' ' || chr(9)), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(value, ' ' || chr(9)), ',', '') AS DOUBLE) END)) AS value_num,
        last(CASE WHEN value IN ('nan', 'None', 'NoneType', 'NA', '<NA>') THEN NULL ELSE value END ORDER BY charttime NULLS LAST, rn) AS last_text
      FROM p GROUP BY ALL)
    SELECT subject_id, hadm_id, day_index, itemid, value_num, CASE WHEN value_num IS NULL THEN last_text END AS value_text
    FROM g
),
s_procedures_daily AS (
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
      FROM spine s LEFT JOIN pc USING (subject_id, hadm_id, day_index) LEFT JOIN pl USING (subject_id, hadm_id, day_index))
    SELECT * FROM procd
),
s_transfers_daily AS (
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
    d AS (SELECT x.*, CAST(unnest(generate_series(lo, hi)) AS BIGINT) AS day_index FROM x WHERE lo <= hi),
    p AS (
      SELECT subject_id, hadm_id, day_index,
        first(struct_pack(eventtype, careunit, intime, outtime) ORDER BY intime, rn) FILTER (WHERE careunit IS NOT NULL) AS u,
        last(struct_pack(eventtype, careunit, intime, outtime) ORDER BY intime, rn) AS a
      FROM d GROUP BY subject_id, hadm_id, day_index)
    SELECT subject_id, hadm_id, day_index,
      coalesce(u, a).eventtype AS transfers_eventtype, coalesce(u, a).careunit AS transfers_careunit,
      coalesce(u, a).intime AS transfers_intime, coalesce(u, a).outtime AS transfers_outtime
    FROM p
),
s_prescriptions_daily AS (
    WITH rx AS (SELECT *, row_number() OVER () AS rn FROM prescriptions),
    bounds AS (
      SELECT subject_id, hadm_id, CAST(min(admittime) AS DATE) AS admit_date,
             greatest(date_diff('day', CAST(min(admittime) AS DATE),
                      CAST(coalesce(arg_min_null(dischtime, admittime), min(admittime)) AS DATE)), 0) AS last_day
      FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
      GROUP BY subject_id, hadm_id),
    p AS (SELECT e.*, greatest(coalesce(date_diff('day', b.admit_date, CAST(coalesce(e.starttime, e.stoptime) AS DATE)), 0), 0) AS day_index
      FROM rx e JOIN bounds b USING (subject_id, hadm_id)
      WHERE greatest(coalesce(date_diff('day', b.admit_date, CAST(coalesce(e.starttime, e.stoptime) AS DATE)), 0), 0) <= b.last_day AND TRUE)
    SELECT subject_id, hadm_id, day_index,
      CAST(count(drug) AS BIGINT) AS presc_orders_count, min(starttime) AS presc_first_start, max(stoptime) AS presc_last_stop,
      last(drug ORDER BY rn) FILTER (WHERE drug IS NOT NULL) AS presc_last_drug,
      last(route ORDER BY rn) FILTER (WHERE route IS NOT NULL) AS presc_last_route,
      max(CASE WHEN regexp_full_match(replace(trim(dose_val_rx, ' ' || chr(9)), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(dose_val_rx, ' ' || chr(9)), ',', '') AS DOUBLE) END) AS presc_max_dose, max(CASE WHEN regexp_full_match(replace(trim(prod_strength, ' ' || chr(9)), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(prod_strength, ' ' || chr(9)), ',', '') AS DOUBLE) END) AS presc_max_strength,
      max(doses_per_24_hrs) AS presc_doses_per_24h
    FROM p GROUP BY subject_id, hadm_id, day_index
),
s_other_labs_daily AS (
    WITH lab AS (SELECT *, row_number() OVER () AS rn FROM labevents),
    bounds AS (
      SELECT subject_id, hadm_id, CAST(min(admittime) AS DATE) AS admit_date,
             greatest(date_diff('day', CAST(min(admittime) AS DATE),
                      CAST(coalesce(arg_min_null(dischtime, admittime), min(admittime)) AS DATE)), 0) AS last_day
      FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
      GROUP BY subject_id, hadm_id),
    p AS (SELECT e.*, greatest(coalesce(date_diff('day', b.admit_date, CAST(e.charttime AS DATE)), 0), 0) AS day_index
      FROM lab e JOIN bounds b USING (subject_id, hadm_id)
      WHERE greatest(coalesce(date_diff('day', b.admit_date, CAST(e.charttime AS DATE)), 0), 0) <= b.last_day AND TRUE),
    n AS (SELECT *, coalesce(valuenum, CASE WHEN regexp_full_match(replace(trim(value, ' ' || chr(9)), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(value, ' ' || chr(9)), ',', '') AS DOUBLE) END) AS num FROM p)
    SELECT subject_id, hadm_id, day_index,
      CAST(count(itemid) AS BIGINT) AS other_labs_count,
      CAST(count(num) AS BIGINT) AS other_labs_numeric_count,
      CAST(CAST(sum(CAST(CAST(num AS VARCHAR) AS DECIMAL(38, 12))) AS VARCHAR) AS DOUBLE) / count(num) AS other_labs_numeric_mean,
      max(num) AS other_labs_numeric_max,
      CAST(count(*) FILTER (WHERE lower(flag) LIKE '%abnormal%') AS BIGINT) AS other_labs_abnormal_count,
      max(charttime) AS other_labs_last_charttime,
      last(itemid ORDER BY charttime NULLS LAST, rn) FILTER (WHERE itemid IS NOT NULL) AS other_labs_last_itemid,
      last(value ORDER BY charttime NULLS LAST, rn) FILTER (WHERE value IS NOT NULL) AS other_labs_last_value,
      last(flag ORDER BY charttime NULLS LAST, rn) FILTER (WHERE flag IS NOT NULL) AS other_labs_last_flag
    FROM n GROUP BY subject_id, hadm_id, day_index
),
s_diagnoses_summary AS (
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
      FROM g)
    SELECT * FROM diag
),
s_drg_summary AS (
    WITH bounds AS (
      SELECT subject_id, hadm_id, CAST(min(admittime) AS DATE) AS admit_date,
             greatest(date_diff('day', CAST(min(admittime) AS DATE),
                      CAST(coalesce(arg_min_null(dischtime, admittime), min(admittime)) AS DATE)), 0) AS last_day
      FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
      GROUP BY subject_id, hadm_id),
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
    SELECT * FROM drg
)
SELECT 'icu_daily' AS source, CAST((SELECT count(*) FROM spine) AS BIGINT) AS spine_days,
  CAST((SELECT count(*) FROM spine p WHERE EXISTS (SELECT 1 FROM s_icu_daily f WHERE f.subject_id = p.subject_id
        AND f.hadm_id = p.hadm_id AND f.day_index = p.day_index )) AS BIGINT) AS filled_days
UNION ALL
SELECT 'vanco_daily' AS source, CAST((SELECT count(*) FROM spine) AS BIGINT) AS spine_days,
  CAST((SELECT count(*) FROM spine p WHERE EXISTS (SELECT 1 FROM s_vanco_daily f WHERE f.subject_id = p.subject_id
        AND f.hadm_id = p.hadm_id AND f.day_index = p.day_index )) AS BIGINT) AS filled_days
UNION ALL
SELECT 'chart_item_daily' AS source, CAST((SELECT count(*) FROM spine) AS BIGINT) AS spine_days,
  CAST((SELECT count(*) FROM spine p WHERE EXISTS (SELECT 1 FROM s_chart_item_daily f WHERE f.subject_id = p.subject_id
        AND f.hadm_id = p.hadm_id AND f.day_index = p.day_index )) AS BIGINT) AS filled_days
UNION ALL
SELECT 'procedures_daily' AS source, CAST((SELECT count(*) FROM spine) AS BIGINT) AS spine_days,
  CAST((SELECT count(*) FROM spine p WHERE EXISTS (SELECT 1 FROM s_procedures_daily f WHERE f.subject_id = p.subject_id
        AND f.hadm_id = p.hadm_id AND f.day_index = p.day_index AND proc_count > 0)) AS BIGINT) AS filled_days
UNION ALL
SELECT 'transfers_daily' AS source, CAST((SELECT count(*) FROM spine) AS BIGINT) AS spine_days,
  CAST((SELECT count(*) FROM spine p WHERE EXISTS (SELECT 1 FROM s_transfers_daily f WHERE f.subject_id = p.subject_id
        AND f.hadm_id = p.hadm_id AND f.day_index = p.day_index )) AS BIGINT) AS filled_days
UNION ALL
SELECT 'prescriptions_daily' AS source, CAST((SELECT count(*) FROM spine) AS BIGINT) AS spine_days,
  CAST((SELECT count(*) FROM spine p WHERE EXISTS (SELECT 1 FROM s_prescriptions_daily f WHERE f.subject_id = p.subject_id
        AND f.hadm_id = p.hadm_id AND f.day_index = p.day_index )) AS BIGINT) AS filled_days
UNION ALL
SELECT 'other_labs_daily' AS source, CAST((SELECT count(*) FROM spine) AS BIGINT) AS spine_days,
  CAST((SELECT count(*) FROM spine p WHERE EXISTS (SELECT 1 FROM s_other_labs_daily f WHERE f.subject_id = p.subject_id
        AND f.hadm_id = p.hadm_id AND f.day_index = p.day_index )) AS BIGINT) AS filled_days
UNION ALL
SELECT 'diagnoses_summary' AS source, CAST((SELECT count(*) FROM spine) AS BIGINT) AS spine_days,
  CAST((SELECT count(*) FROM spine p WHERE EXISTS (SELECT 1 FROM s_diagnoses_summary f WHERE f.subject_id = p.subject_id
        AND f.hadm_id = p.hadm_id)) AS BIGINT) AS filled_days
UNION ALL
SELECT 'drg_summary' AS source, CAST((SELECT count(*) FROM spine) AS BIGINT) AS spine_days,
  CAST((SELECT count(*) FROM spine p WHERE EXISTS (SELECT 1 FROM s_drg_summary f WHERE f.subject_id = p.subject_id
        AND f.hadm_id = p.hadm_id)) AS BIGINT) AS filled_days
