WITH a AS (SELECT *, row_number() OVER () AS rn FROM admissions),
k AS (SELECT *, row_number() OVER (PARTITION BY subject_id, hadm_id ORDER BY rn) AS k FROM a
      WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL)
SELECT subject_id, hadm_id, admittime, dischtime, deathtime, admission_type, admit_provider_id, admission_location, discharge_location, insurance, language, marital_status, race, edregtime, edouttime, hospital_expire_flag FROM k WHERE k = 1
