-- uses: staged_facts
WITH latest AS (
    SELECT DISTINCT ON (id) id AS group_id, admin_id, group_name, is_private FROM stg_groups
    ORDER BY batch_dt DESC, admin_id DESC NULLS LAST, group_name DESC NULLS LAST,
        is_private DESC NULLS LAST
)
SELECT g.*, registration_dt,
    (SELECT count(*) FROM members m WHERE m.group_id = g.group_id) AS members,
    (SELECT count(*) FROM members m WHERE m.group_id = g.group_id AND added) AS added_users,
    (SELECT count(*) FROM group_messages m WHERE m.group_id = g.group_id) AS messages,
    (SELECT count(DISTINCT user_id) FROM posts p WHERE p.group_id = g.group_id) AS posters,
    (SELECT max(message_ts) FROM group_messages m WHERE m.group_id = g.group_id) AS last_message_ts
FROM latest g JOIN known_groups USING (group_id)
