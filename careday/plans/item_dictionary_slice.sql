SELECT DISTINCT itemid FROM d_items WHERE lower(trim(linksto, ' ' || chr(9))) = 'chartevents' AND itemid IS NOT NULL
