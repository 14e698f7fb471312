-- uses: staged_facts
WITH latest AS (
    SELECT DISTINCT ON (id) id AS user_id, chat_name, country, age FROM stg_users
    ORDER BY batch_dt DESC, chat_name DESC NULLS LAST, country DESC NULLS LAST, age DESC NULLS LAST
)
SELECT u.*, registration_dt,
    (SELECT count(*) FROM members m WHERE m.user_id = u.user_id AND added) AS groups_added,
    (SELECT count(DISTINCT id) FROM stg_groups WHERE admin_id = u.user_id) AS groups_administered,
    (SELECT count(*) FROM sent s WHERE s.user_id = u.user_id) AS messages_sent,
    (SELECT count(DISTINCT message_id) FROM stg_dialogs WHERE message_to = u.user_id)
        AS messages_received,
    (SELECT max(message_ts) FROM sent s WHERE s.user_id = u.user_id) AS last_message_ts
FROM latest u JOIN known_users USING (user_id)
