-- Every stretch between two neighbouring starts or stops of an admission, and the drugs active in it.
WITH orders AS (
  SELECT DISTINCT subject_id, hadm_id, lower(trim(drug, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS drug, starttime, stoptime FROM prescriptions
  WHERE stoptime > starttime AND subject_id IS NOT NULL AND hadm_id IS NOT NULL),
points AS (SELECT subject_id, hadm_id, starttime AS t FROM orders UNION SELECT subject_id, hadm_id, stoptime FROM orders),
stretches AS (SELECT subject_id, hadm_id, t, lead(t) OVER (PARTITION BY subject_id, hadm_id ORDER BY t) AS until FROM points),
active AS (
  SELECT DISTINCT subject_id, hadm_id, t, until, drug FROM stretches JOIN orders USING (subject_id, hadm_id)
  WHERE drug <> '' AND starttime <= t AND stoptime >= until)
SELECT a.subject_id, a.hadm_id, a.drug AS drug_a, b.drug AS drug_b, CAST(sum(date_diff('microsecond', a.t, a.until)) AS DOUBLE) / 60000000 AS overlap_minutes
FROM active a JOIN active b ON a.subject_id = b.subject_id AND a.hadm_id = b.hadm_id AND a.t = b.t AND a.drug < b.drug
GROUP BY ALL
