SELECT message_group AS group_id, message_ts::DATE AS activity_date,
    count(DISTINCT message_id) AS messages, count(DISTINCT message_from) AS posters
FROM stg_dialogs WHERE message_group IS NOT NULL AND message_ts IS NOT NULL GROUP BY ALL
