-- Shared table expressions: what staging says once repeats and unknown ids are left out.
known_users AS (
    SELECT id AS user_id, min(registration_dt) AS registration_dt, min(batch_dt) AS known_since
    FROM stg_users GROUP BY id
),
known_groups AS (
    SELECT id AS group_id, min(registration_dt) AS registration_dt, min(batch_dt) AS known_since
    FROM stg_groups GROUP BY id
),
oldest_groups AS (
    SELECT group_id FROM known_groups ORDER BY registration_dt NULLS FIRST, group_id LIMIT 10
),
deliveries AS (
    SELECT batch_dt FROM stg_users UNION SELECT batch_dt FROM stg_groups
    UNION SELECT batch_dt FROM stg_dialogs UNION SELECT batch_dt FROM stg_group_log
),
known_log AS (
    SELECT * FROM stg_group_log
    SEMI JOIN known_users USING (user_id) SEMI JOIN known_groups USING (group_id)
),
members AS (
    SELECT user_id, group_id,
        count(*) FILTER (event = 'add') > 0 AS added,
        min(datetime) FILTER (event = 'add') AS added_dt,
        EXISTS (FROM stg_dialogs WHERE message_from = user_id) AS wrote
    FROM known_log GROUP BY user_id, group_id
),
conversions AS (
    SELECT group_id,
        count(*) FILTER (added) AS cnt_added_users,
        nullif(count(*) FILTER (wrote), 0) AS cnt_users_in_group_with_messages,
        (2000 * cnt_users_in_group_with_messages + cnt_added_users) // (2 * cnt_added_users) / 10
            AS group_conversion
    FROM members GROUP BY group_id HAVING cnt_added_users > 0
),
message_times AS (
    SELECT message_id, min(message_ts) AS message_ts FROM stg_dialogs GROUP BY message_id
),
sent AS (
    SELECT DISTINCT message_id, user_id, t.message_ts
    FROM stg_dialogs JOIN known_users ON user_id = message_from
    JOIN message_times t USING (message_id)
),
group_messages AS (
    SELECT DISTINCT message_id, group_id, t.message_ts
    FROM stg_dialogs JOIN known_groups ON group_id = message_group
    JOIN message_times t USING (message_id)
),
posts AS (
    SELECT message_id, user_id, group_id, sent.message_ts
    FROM sent JOIN group_messages USING (message_id)
),
direct_messages AS (
    SELECT DISTINCT message_id, message_from AS src, message_to AS dst FROM stg_dialogs
    WHERE message_group IS NULL AND message_from <> message_to
        AND message_from IN (SELECT id FROM stg_users) AND message_to IN (SELECT id FROM stg_users)
)
