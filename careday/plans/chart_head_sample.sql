SELECT subject_id, hadm_id, stay_id, caregiver_id, charttime, storetime, itemid, value, valuenum, valueuom, warning FROM chartevents
WHERE itemid = 300101 AND charttime IS NOT NULL
ORDER BY charttime NULLS LAST, storetime NULLS LAST, subject_id NULLS LAST, hadm_id NULLS LAST, value NULLS LAST,
         valuenum NULLS LAST
LIMIT 20
