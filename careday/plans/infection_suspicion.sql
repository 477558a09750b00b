WITH antibiotics AS (
  SELECT subject_id, hadm_id, starttime AS antibiotic_time FROM inputevents
  WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL AND starttime IS NOT NULL AND ordercategoryname ILIKE '%antibiotic%'),
cultures AS (SELECT subject_id, charttime AS culture_time FROM microbiologyevents WHERE charttime IS NOT NULL)
SELECT subject_id, hadm_id, least(antibiotic_time, culture_time) AS suspected_time, antibiotic_time, culture_time
FROM antibiotics JOIN cultures USING (subject_id)
WHERE culture_time BETWEEN antibiotic_time - INTERVAL 72 HOURS AND antibiotic_time + INTERVAL 24 HOURS
QUALIFY row_number() OVER (PARTITION BY subject_id, hadm_id ORDER BY least(antibiotic_time, culture_time), antibiotic_time, culture_time) = 1
