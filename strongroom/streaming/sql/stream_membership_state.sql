SELECT user_id, group_id, min(datetime) AS first_event_dt, max(datetime) AS last_event_dt,
    first(event <> 'leave' ORDER BY datetime DESC, event <> 'leave') AS is_member
FROM stg_group_log
WHERE event IN ('add', 'create', 'leave')
    AND user_id IS NOT NULL AND group_id IS NOT NULL AND datetime IS NOT NULL
GROUP BY user_id, group_id
