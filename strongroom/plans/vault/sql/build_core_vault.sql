-- uses: staged_facts, offered_keys
SELECT table_name, count(first_id) AS row_count,
    count(DISTINCT (first_id, second_id)) FILTER (first_id IS NOT NULL) AS key_count,
    CASE table_name
        WHEN 'l_user_message'
            THEN (SELECT count(*) FROM stg_dialogs ANTI JOIN known_users ON user_id = message_from)
        WHEN 'l_admins'
            THEN (SELECT count(*) FROM stg_groups ANTI JOIN known_users ON user_id = admin_id)
        ELSE 0
    END AS unresolved_rows
FROM vault_tables t LEFT JOIN vault_rows USING (table_name)
WHERE t.follows <> 'l_user_group_activity' GROUP BY table_name
