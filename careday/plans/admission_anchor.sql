SELECT subject_id, hadm_id, CAST(min(admittime) AS DATE) AS admit_date
FROM admissions
WHERE admittime IS NOT NULL AND subject_id IS NOT NULL AND hadm_id IS NOT NULL
GROUP BY subject_id, hadm_id
