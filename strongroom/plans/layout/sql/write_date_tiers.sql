WITH tiered AS (
    SELECT message_ts,
        CASE
            WHEN message_ts IS NULL THEN 'none'
            WHEN date_diff('year', message_ts, DATE '2024-07-01') >= 2 THEN 'year'
            WHEN date_diff('month', message_ts, DATE '2024-07-01') >= 3 THEN 'month'
            ELSE 'day'
        END AS tier
    FROM stg_dialogs
)
SELECT tier, date_trunc(nullif(tier, 'none'), message_ts)::DATE AS tier_start,
    count(*) AS row_count, min(message_ts) AS first_ts, max(message_ts) AS last_ts
FROM tiered GROUP BY ALL
