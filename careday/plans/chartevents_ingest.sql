SELECT subject_id, hadm_id, stay_id, caregiver_id, charttime, storetime, itemid, value, valuenum, valueuom, warning FROM chartevents
WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL AND itemid IS NOT NULL
