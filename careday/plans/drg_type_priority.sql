SELECT DISTINCT drg_type,
  CAST(CASE WHEN drg_type = 'APR' THEN 2 WHEN drg_type = 'HCFA' THEN 1 ELSE 0 END AS BIGINT) AS priority
FROM drgcodes
