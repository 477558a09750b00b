WITH lab AS (SELECT *, row_number() OVER () AS rn FROM labevents)
SELECT specimen_id, max(valuenum) AS valuenum, max(value) AS value,
  last(ref_range_lower ORDER BY rn) FILTER (WHERE ref_range_lower IS NOT NULL) AS ref_range_lower,
  last(ref_range_upper ORDER BY rn) FILTER (WHERE ref_range_upper IS NOT NULL) AS ref_range_upper,
  last(flag ORDER BY rn) FILTER (WHERE flag IS NOT NULL) AS flag,
  last(storetime ORDER BY rn) FILTER (WHERE storetime IS NOT NULL) AS storetime
FROM lab GROUP BY specimen_id
