-- uses: staged_facts
WITH active_dates AS (
    SELECT message_ts::DATE AS activity_date, count(DISTINCT message_id) AS messages
    FROM sent GROUP BY activity_date
)
SELECT activity_date, messages,
    count(DISTINCT user_id) FILTER (sent_on = activity_date) AS senders_1d,
    count(DISTINCT user_id) FILTER (sent_on > activity_date - 7) AS senders_7d,
    count(DISTINCT user_id) AS senders_30d
FROM active_dates JOIN (SELECT DISTINCT user_id, message_ts::DATE AS sent_on FROM sent)
    ON sent_on BETWEEN activity_date - 29 AND activity_date
GROUP BY activity_date, messages
