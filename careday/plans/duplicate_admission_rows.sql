WITH a AS (SELECT * FROM admissions WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL),
c AS (SELECT subject_id, hadm_id, count(*) AS key_rows FROM a GROUP BY ALL HAVING count(*) > 1)
SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime, a.deathtime, a.admission_type, a.admit_provider_id, a.admission_location, a.discharge_location, a.insurance, a.language, a.marital_status, a.race, a.edregtime, a.edouttime, a.hospital_expire_flag, CAST(c.key_rows AS BIGINT) AS key_rows
FROM a JOIN c ON a.subject_id = c.subject_id AND a.hadm_id = c.hadm_id
