WITH bounds AS (
  SELECT subject_id, hadm_id, CAST(min(admittime) AS DATE) AS admit_date,
         greatest(date_diff('day', CAST(min(admittime) AS DATE),
                  CAST(coalesce(arg_min_null(dischtime, admittime), min(admittime)) AS DATE)), 0) AS last_day
  FROM admissions WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
  GROUP BY subject_id, hadm_id),
known AS (
  SELECT e.*, greatest(coalesce(date_diff('day', admit_date, CAST(charttime AS DATE)), 0), 0) AS day_index, last_day,
    CASE WHEN regexp_full_match(trim(quantity, ' ' || chr(9)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(quantity AS DOUBLE) END AS number
  FROM (SELECT *, row_number() OVER () AS rn FROM microbiologyevents) e JOIN bounds USING (subject_id, hadm_id)),
share AS (SELECT count(number) > 0.01 * count(*) AS mostly FROM known),
-- arg_max skips null values, so it gives each column's own last value.
placed AS (SELECT *, row_number() OVER (ORDER BY charttime NULLS LAST, rn) AS pos FROM known WHERE day_index <= last_day)
SELECT subject_id, hadm_id, day_index,
  arg_max(microevent_id, pos) AS micro_microevent_id,
  arg_max(micro_specimen_id, pos) AS micro_micro_specimen_id,
  arg_max(order_provider_id, pos) AS micro_order_provider_id,
  arg_max(chartdate, pos) AS micro_chartdate,
  arg_max(charttime, pos) AS micro_charttime,
  arg_max(spec_itemid, pos) AS micro_spec_itemid,
  arg_max(spec_type_desc, pos) AS micro_spec_type_desc,
  arg_max(test_seq, pos) AS micro_test_seq,
  arg_max(storedate, pos) AS micro_storedate,
  arg_max(storetime, pos) AS micro_storetime,
  arg_max(test_itemid, pos) AS micro_test_itemid,
  arg_max(test_name, pos) AS micro_test_name,
  arg_max(org_itemid, pos) AS micro_org_itemid,
  arg_max(org_name, pos) AS micro_org_name,
  arg_max(isolate_num, pos) AS micro_isolate_num,
  CASE WHEN (SELECT mostly FROM share) THEN coalesce(CAST(arg_max(number, pos) FILTER (WHERE number IS NOT NULL) AS VARCHAR), arg_max(quantity, pos)) ELSE arg_max(quantity, pos) END AS micro_quantity,
  arg_max(ab_itemid, pos) AS micro_ab_itemid,
  arg_max(ab_name, pos) AS micro_ab_name,
  arg_max(dilution_text, pos) AS micro_dilution_text,
  arg_max(dilution_comparison, pos) AS micro_dilution_comparison,
  arg_max(dilution_value, pos) AS micro_dilution_value,
  arg_max(interpretation, pos) AS micro_interpretation,
  arg_max(comments, pos) AS micro_comments
FROM placed GROUP BY subject_id, hadm_id, day_index
