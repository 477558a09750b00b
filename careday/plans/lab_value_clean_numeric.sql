SELECT labevent_id, CASE WHEN regexp_full_match(replace(trim(value, ' ' || chr(9)), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(replace(trim(value, ' ' || chr(9)), ',', '') AS DOUBLE) END AS value_number FROM labevents
