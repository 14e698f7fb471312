WITH delivered AS (
    SELECT DISTINCT ON (message_id, batch_dt) *,
        json_array(message, message_from, message_to) AS content
    FROM stg_dialogs
    ORDER BY message DESC NULLS LAST, message_from DESC NULLS LAST, message_to DESC NULLS LAST
)
SELECT message_id, message, message_from, message_to, batch_dt AS load_dt, 's3' AS load_src
FROM delivered
QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY message_id ORDER BY batch_dt)
