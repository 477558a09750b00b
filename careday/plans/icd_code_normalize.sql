SELECT DISTINCT icd_code, upper(trim(replace(icd_code, '.', ''), ' ' || chr(9))) AS norm_code FROM diagnoses_icd WHERE icd_code IS NOT NULL
