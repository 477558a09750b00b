WITH results AS (
  SELECT *, CASE upper(trim(interpretation, ' ' || chr(9))) WHEN 'R' THEN 3 WHEN 'I' THEN 2 WHEN 'S' THEN 1 END AS grade
  FROM microbiologyevents WHERE org_itemid IS NOT NULL AND ab_itemid IS NOT NULL),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY subject_id, org_itemid ORDER BY chartdate, micro_specimen_id) AS nth
  FROM results WHERE grade IS NOT NULL),
patients AS (
  SELECT subject_id, org_itemid, ab_itemid, max(grade) AS grade, max(org_name) AS org_name, max(ab_name) AS ab_name
  FROM ranked WHERE nth = 1 GROUP BY ALL)
SELECT org_itemid, ab_itemid, max(org_name) AS org_name, max(ab_name) AS ab_name, count(*) AS isolates,
  count(*) FILTER (WHERE grade = 1) AS susceptible, count(*) FILTER (WHERE grade = 2) AS intermediate,
  count(*) FILTER (WHERE grade = 3) AS resistant, count(*) FILTER (WHERE grade = 1) / count(*) AS susceptible_share
FROM patients GROUP BY org_itemid, ab_itemid
