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
