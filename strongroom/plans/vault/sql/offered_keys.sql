-- Shared table expressions: each staged row's key for each hub and link. ``loadable_dt`` is the
-- first delivery by which both the row and its parents have come.
offered AS (
    SELECT 'h_users' AS table_name, id AS first_id, NULL::BIGINT AS second_id, batch_dt,
        batch_dt AS loadable_dt, NULL::JSON AS event
    FROM stg_users
    UNION ALL SELECT 'h_groups', id, NULL, batch_dt, batch_dt, NULL FROM stg_groups
    UNION ALL SELECT 'h_dialogs', message_id, NULL, batch_dt, batch_dt, NULL FROM stg_dialogs
    UNION ALL
    SELECT 'l_user_message', message_id, user_id, batch_dt, greatest(batch_dt, known_since), NULL
    FROM stg_dialogs JOIN known_users ON user_id = message_from
    UNION ALL
    SELECT 'l_groups_dialogs', group_id, message_id, batch_dt, greatest(batch_dt, known_since), NULL
    FROM stg_dialogs JOIN known_groups ON group_id = message_group
    UNION ALL
    SELECT 'l_admins', id, user_id, batch_dt, greatest(batch_dt, known_since), NULL
    FROM stg_groups JOIN known_users ON user_id = admin_id
    UNION ALL
    SELECT 'l_user_group_activity', user_id, group_id, batch_dt,
        greatest(batch_dt, u.known_since, g.known_since),
        json_array(user_id_from, event, datetime)
    FROM stg_group_log JOIN known_users u USING (user_id) JOIN known_groups g USING (group_id)
),
-- Whose keys each table follows, and whether it holds a row per key, staged row or event.
vault_tables (table_name, follows, grain) AS (
    VALUES ('h_users', 'h_users', 'key'), ('h_groups', 'h_groups', 'key'),
    ('h_dialogs', 'h_dialogs', 'key'), ('l_user_message', 'l_user_message', 'key'),
    ('l_groups_dialogs', 'l_groups_dialogs', 'key'), ('l_admins', 'l_admins', 'key'),
    ('l_user_group_activity', 'l_user_group_activity', 'key'),
    ('s_user_socdem', 'h_users', 'row'), ('s_user_chatinfo', 'h_users', 'row'),
    ('s_group_name', 'h_groups', 'row'), ('s_group_private_status', 'h_groups', 'row'),
    ('s_dialog_info', 'h_dialogs', 'row'), ('s_admins', 'l_admins', 'key'),
    ('s_auth_history', 'l_user_group_activity', 'event')
),
-- The rows of a vault that is loaded once from all of staging.
vault_rows AS (
    SELECT t.table_name, follows, first_id, second_id, loadable_dt
    FROM vault_tables t JOIN offered ON offered.table_name = follows
    QUALIFY grain = 'row' OR 1 = row_number() OVER (
        PARTITION BY t.table_name, first_id, second_id, if(grain = 'event', event, NULL)
        ORDER BY loadable_dt
    )
)
