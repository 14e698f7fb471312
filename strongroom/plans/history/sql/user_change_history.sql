WITH delivered AS (
    SELECT DISTINCT ON (id, batch_dt) *, to_json([chat_name, country, age::VARCHAR]) AS profile
    FROM stg_users ORDER BY chat_name DESC NULLS LAST, country DESC NULLS LAST, age DESC NULLS LAST
),
changes AS (
    FROM delivered
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY id ORDER BY batch_dt)
)
SELECT id AS user_id, batch_dt AS valid_from, lead(batch_dt) OVER versions AS valid_to,
    (row_number() OVER versions)::INTEGER AS version_no, chat_name, country, age
FROM changes WINDOW versions AS (PARTITION BY id ORDER BY batch_dt)
