SELECT subject_id, hadm_id, stay_id, caregiver_id, charttime, storetime, itemid, value, valuenum, valueuom, warning FROM chartevents
WHERE hadm_id = (SELECT hadm_id FROM chartevents WHERE hadm_id IS NOT NULL GROUP BY hadm_id
                 ORDER BY count(*) DESC, hadm_id LIMIT 1)
