SELECT subject_id, hadm_id, charttime AS event_time, 'labevents' AS source, CAST(itemid AS VARCHAR) AS code, CAST(valuenum AS DOUBLE) AS value_num, value AS value_text, valueuom AS unit FROM labevents
UNION ALL SELECT subject_id, hadm_id, charttime AS event_time, 'chartevents' AS source, CAST(itemid AS VARCHAR) AS code, CAST(valuenum AS DOUBLE) AS value_num, value AS value_text, valueuom AS unit FROM chartevents
UNION ALL SELECT subject_id, hadm_id, charttime AS event_time, 'outputevents' AS source, CAST(itemid AS VARCHAR) AS code, CAST(NULL AS DOUBLE) AS value_num, value AS value_text, valueuom AS unit FROM outputevents
UNION ALL SELECT subject_id, hadm_id, charttime AS event_time, 'datetimeevents' AS source, CAST(itemid AS VARCHAR) AS code, CAST(NULL AS DOUBLE) AS value_num, value AS value_text, CAST(NULL AS VARCHAR) AS unit FROM datetimeevents
UNION ALL SELECT subject_id, hadm_id, starttime AS event_time, 'inputevents' AS source, CAST(itemid AS VARCHAR) AS code, CAST(amount AS DOUBLE) AS value_num, statusdescription AS value_text, amountuom AS unit FROM inputevents
UNION ALL SELECT subject_id, hadm_id, starttime AS event_time, 'prescriptions' AS source, CAST(drug AS VARCHAR) AS code, CAST(NULL AS DOUBLE) AS value_num, dose_val_rx AS value_text, dose_unit_rx AS unit FROM prescriptions
UNION ALL SELECT subject_id, hadm_id, charttime AS event_time, 'microbiologyevents' AS source, CAST(test_itemid AS VARCHAR) AS code, CAST(NULL AS DOUBLE) AS value_num, org_name AS value_text, CAST(NULL AS VARCHAR) AS unit FROM microbiologyevents
UNION ALL SELECT subject_id, hadm_id, chartdate AS event_time, 'procedures_icd' AS source, CAST(icd_code AS VARCHAR) AS code, CAST(NULL AS DOUBLE) AS value_num, CAST(NULL AS VARCHAR) AS value_text, CAST(NULL AS VARCHAR) AS unit FROM procedures_icd
UNION ALL SELECT subject_id, hadm_id, admittime AS event_time, 'admissions' AS source, CAST(admission_type AS VARCHAR) AS code, CAST(NULL AS DOUBLE) AS value_num, admission_location AS value_text, CAST(NULL AS VARCHAR) AS unit FROM admissions
UNION ALL SELECT subject_id, hadm_id, intime AS event_time, 'icustays' AS source, CAST(first_careunit AS VARCHAR) AS code, CAST(los AS DOUBLE) AS value_num, last_careunit AS value_text, CAST(NULL AS VARCHAR) AS unit FROM icustays
UNION ALL SELECT subject_id, hadm_id, intime AS event_time, 'transfers' AS source, CAST(eventtype AS VARCHAR) AS code, CAST(NULL AS DOUBLE) AS value_num, careunit AS value_text, CAST(NULL AS VARCHAR) AS unit FROM transfers
