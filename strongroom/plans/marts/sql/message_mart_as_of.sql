WITH first_rows AS (
    SELECT DISTINCT ON (message_id) message_id, batch_dt AS load_dt, message_ts, message_from,
        message_group
    FROM stg_dialogs ORDER BY batch_dt, message_ts DESC NULLS LAST, message_from DESC NULLS LAST,
        message_group DESC NULLS LAST
),
user_versions AS (
    SELECT DISTINCT ON (id, batch_dt) * FROM stg_users
    ORDER BY country DESC NULLS LAST, age DESC NULLS LAST
),
group_versions AS (
    SELECT DISTINCT ON (id, batch_dt) * FROM stg_groups
    ORDER BY group_name DESC NULLS LAST, is_private DESC NULLS LAST
)
SELECT m.*, country AS sender_country, age AS sender_age, group_name, is_private AS group_is_private
FROM first_rows m
ASOF LEFT JOIN user_versions u ON u.id = message_from AND load_dt >= u.batch_dt
ASOF LEFT JOIN group_versions g ON g.id = message_group AND load_dt >= g.batch_dt
