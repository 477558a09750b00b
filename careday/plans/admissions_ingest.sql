WITH a AS (SELECT DISTINCT * FROM admissions
           WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL AND admittime IS NOT NULL)
SELECT subject_id, hadm_id, admittime, dischtime, deathtime, admission_type, admit_provider_id, admission_location, discharge_location, insurance, language, marital_status, race, edregtime, edouttime, hospital_expire_flag FROM a
