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
  last(itemid ORDER BY charttime NULLS LAST, labevent_id) FILTER (WHERE itemid IS NOT NULL) AS other_labs_last_itemid,
  last(value ORDER BY charttime NULLS LAST, labevent_id) FILTER (WHERE value IS NOT NULL) AS other_labs_last_value,
  last(flag ORDER BY charttime NULLS LAST, labevent_id) FILTER (WHERE flag IS NOT NULL) AS other_labs_last_flag
FROM n GROUP BY subject_id, hadm_id, day_index
