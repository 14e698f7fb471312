WITH socdem AS (
    FROM (
        SELECT DISTINCT ON (id, batch_dt) * FROM stg_users
        ORDER BY country DESC NULLS LAST, age DESC NULLS LAST
    )
    WINDOW w AS (PARTITION BY id ORDER BY batch_dt)
    QUALIFY row_number() OVER w = 1 OR country IS DISTINCT FROM lag(country) OVER w
        OR age IS DISTINCT FROM lag(age) OVER w
),
chatinfo AS (
    FROM (SELECT id, batch_dt, max(chat_name) AS chat_name FROM stg_users GROUP BY ALL)
    WINDOW w AS (PARTITION BY id ORDER BY batch_dt)
    QUALIFY row_number() OVER w = 1 OR chat_name IS DISTINCT FROM lag(chat_name) OVER w
)
SELECT DISTINCT ON (snapshot_dt, s.id) snapshot_dt, s.id AS user_id, s.batch_dt AS socdem_load_dt,
    c.batch_dt AS chatinfo_load_dt, country, age, c.chat_name
FROM (SELECT DISTINCT batch_dt AS snapshot_dt FROM stg_users)
JOIN socdem s ON s.batch_dt <= snapshot_dt
JOIN chatinfo c ON c.id = s.id AND c.batch_dt <= snapshot_dt
ORDER BY s.batch_dt DESC, c.batch_dt DESC
