-- uses: staged_facts, offered_keys
-- Which segment a key falls into is open, so this states the sums over each table's segments.
SELECT table_name, count(*) AS row_count, count(DISTINCT key) AS key_count
FROM (
    SELECT table_name, (if(table_name = 'l_user_message', 0, first_id), second_id) AS key
    FROM vault_rows
    UNION ALL SELECT 'stg_users', (id, 0) FROM stg_users
    UNION ALL SELECT 'stg_groups', (id, 0) FROM stg_groups
    UNION ALL SELECT 'stg_dialogs', (message_id, 0) FROM stg_dialogs
    UNION ALL SELECT 'stg_group_log', (id, 0) FROM stg_group_log
)
GROUP BY table_name
