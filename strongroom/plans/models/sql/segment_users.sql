-- uses: staged_facts
SELECT user_id,
    (SELECT count(*) FROM members m WHERE m.user_id = u.user_id AND added) AS groups_added,
    (
        SELECT count(DISTINCT l.user_id) FROM known_log l
        WHERE user_id_from = u.user_id AND event = 'add'
    ) AS invitees,
    (
        SELECT count(DISTINCT message_id) FROM stg_dialogs
        WHERE message_from = user_id AND message_group IS NOT NULL
    ) AS group_posts,
    (
        SELECT count(DISTINCT message_id) FROM stg_dialogs
        WHERE message_from = user_id AND message_group IS NULL
    ) AS direct_messages
FROM known_users u
