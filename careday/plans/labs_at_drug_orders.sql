WITH orders AS (
  SELECT DISTINCT subject_id, starttime, drug FROM prescriptions
  WHERE subject_id IS NOT NULL AND starttime IS NOT NULL AND drug IS NOT NULL),
results AS (
  SELECT subject_id, itemid, labevent_id, charttime, coalesce(valuenum, CASE WHEN regexp_full_match(replace(trim(value, ' ' || chr(9)), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(value, ' ' || chr(9)), ',', '') AS DOUBLE) END) AS value_num FROM labevents)
SELECT o.subject_id, o.starttime, o.drug, r.itemid, r.labevent_id, r.charttime, r.value_num
FROM orders o JOIN results r ON r.subject_id = o.subject_id AND r.charttime <= o.starttime AND r.value_num IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.subject_id, o.starttime, o.drug, r.itemid ORDER BY r.charttime DESC, r.labevent_id DESC) = 1
