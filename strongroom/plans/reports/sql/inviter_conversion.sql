-- uses: staged_facts
WITH invited AS (
    SELECT DISTINCT user_id_from AS inviter_id, user_id, group_id,
        EXISTS (FROM posts p WHERE p.user_id = l.user_id AND p.group_id = l.group_id) AS posted
    FROM known_log l
    WHERE event = 'add' AND user_id_from <> user_id AND user_id_from IN (SELECT id FROM stg_users)
)
SELECT inviter_id, count(*) AS invitations, count(DISTINCT user_id) AS invitees,
    count(DISTINCT group_id) AS group_count, count(*) FILTER (posted) AS converted,
    (2000 * converted + invitations) // (2 * invitations) / 10 AS conversion
FROM invited GROUP BY inviter_id
