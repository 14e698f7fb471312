SELECT group_id, user_id, datetime AS added_dt, min(message_ts) AS first_post_ts,
    count(DISTINCT message_id) AS posts
FROM stg_group_log JOIN stg_dialogs ON message_group = group_id AND message_from = user_id
WHERE event = 'add' AND message_ts BETWEEN datetime AND datetime + INTERVAL 24 HOUR GROUP BY ALL
