-- uses: staged_facts
SELECT *, if(missing_id IS NULL, 'null_id', 'unknown_id') AS reason
FROM (
    SELECT 'l_user_message' AS link_table, 'message_from' AS source_column, message_id AS source_id,
        batch_dt, message_from AS missing_id
    FROM stg_dialogs ANTI JOIN known_users ON user_id = message_from
    UNION ALL SELECT 'l_admins', 'admin_id', id, batch_dt, admin_id
    FROM stg_groups ANTI JOIN known_users ON user_id = admin_id
    UNION ALL SELECT 'l_user_group_activity', 'user_id', id, batch_dt, user_id
    FROM stg_group_log ANTI JOIN known_users USING (user_id)
    UNION ALL SELECT 'l_user_group_activity', 'group_id', id, batch_dt, group_id
    FROM stg_group_log ANTI JOIN known_groups USING (group_id)
)
