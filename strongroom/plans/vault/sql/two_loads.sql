-- Shared table expressions: hubs and links after a load up to 2024-01-01 and one of the rest.
loads (load_dt, after_dt, until_dt) AS (
    VALUES (TIMESTAMP '2024-01-01', TIMESTAMP '-infinity', TIMESTAMP '2024-01-01'),
        (TIMESTAMP '2024-07-01', TIMESTAMP '2024-01-01', TIMESTAMP 'infinity')
),
user_rows AS (FROM stg_users JOIN loads ON batch_dt > after_dt AND batch_dt <= until_dt),
group_rows AS (FROM stg_groups JOIN loads ON batch_dt > after_dt AND batch_dt <= until_dt),
dialog_rows AS (FROM stg_dialogs JOIN loads ON batch_dt > after_dt AND batch_dt <= until_dt),
log_rows AS (FROM stg_group_log JOIN loads ON batch_dt > after_dt AND batch_dt <= until_dt),
h_users AS (
    SELECT DISTINCT ON (id) id AS user_id, registration_dt, load_dt
    FROM user_rows ORDER BY load_dt, registration_dt NULLS LAST
),
h_groups AS (
    SELECT DISTINCT ON (id) id AS group_id, registration_dt, load_dt
    FROM group_rows ORDER BY load_dt, registration_dt NULLS LAST
),
h_dialogs AS (
    SELECT DISTINCT ON (message_id) message_id, message_ts, load_dt
    FROM dialog_rows ORDER BY load_dt, message_ts NULLS LAST
),
l_admins AS (
    SELECT user_id, id AS group_id, min(r.load_dt) AS load_dt
    FROM group_rows r JOIN h_users u ON user_id = admin_id AND u.load_dt <= r.load_dt
    GROUP BY ALL
),
linked_log AS (
    SELECT r.* FROM log_rows r
    JOIN h_users u ON u.user_id = r.user_id AND u.load_dt <= r.load_dt
    JOIN h_groups g ON g.group_id = r.group_id AND g.load_dt <= r.load_dt
)
