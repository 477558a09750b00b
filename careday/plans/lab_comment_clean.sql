SELECT labevent_id,
  CASE WHEN trim(comments, ' ' || chr(9)) IN ('', '___', 'nan', 'None', 'none', 'NaN') THEN NULL ELSE trim(comments, ' ' || chr(9)) END AS comment
FROM labevents
