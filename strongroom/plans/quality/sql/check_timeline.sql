-- uses: staged_facts
SELECT DISTINCT * FROM (
    SELECT 'message_before_sender' AS rule, message_id AS record_id, user_id AS parent_id,
        message_ts AS record_dt, registration_dt AS parent_registration_dt
    FROM sent JOIN known_users USING (user_id)
    UNION ALL SELECT 'message_before_group', message_id, group_id, message_ts, registration_dt
    FROM group_messages JOIN known_groups USING (group_id)
    UNION ALL SELECT 'event_before_user', id, user_id, datetime, registration_dt
    FROM stg_group_log JOIN known_users USING (user_id)
    UNION ALL SELECT 'event_before_group', id, group_id, datetime, registration_dt
    FROM stg_group_log JOIN known_groups USING (group_id)
    UNION ALL SELECT 'group_before_admin', id, admin_id, g.registration_dt, u.registration_dt
    FROM stg_groups JOIN known_groups g ON group_id = id JOIN known_users u ON user_id = admin_id
) WHERE record_dt < parent_registration_dt
