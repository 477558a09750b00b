SELECT labevent_id, coalesce(lower(flag) LIKE '%abnormal%', false) AS is_abnormal FROM labevents
