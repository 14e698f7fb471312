-- uses: staged_facts
SELECT 'h_dialogs' AS table_name, message_id, NULL::BIGINT AS parent_id FROM message_times
UNION ALL SELECT 'l_user_message', message_id, user_id FROM sent
UNION ALL SELECT 'l_groups_dialogs', message_id, group_id FROM group_messages
