SELECT message_ts::DATE AS message_date, count(*) AS row_count,
    count(DISTINCT message_id) AS messages, count(DISTINCT message_from) AS senders
FROM stg_dialogs WHERE message_date BETWEEN DATE '2022-12-15' AND DATE '2024-05-10'
GROUP BY message_date
