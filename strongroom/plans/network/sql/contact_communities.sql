-- uses: staged_facts
WITH RECURSIVE contacts AS (
    SELECT src, dst FROM direct_messages INTERSECT SELECT dst, src FROM direct_messages
),
lowest (user_id, community_id) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM known_users
    UNION ALL
    SELECT dst, min(changed.community_id)
    FROM lowest changed JOIN contacts ON src = changed.user_id
    JOIN recurring.lowest held ON held.user_id = dst
    WHERE changed.community_id < held.community_id GROUP BY dst
)
SELECT user_id, community_id, count(*) OVER (PARTITION BY community_id) AS community_size,
    (SELECT count(*) FROM contacts WHERE src = user_id) AS contacts
FROM lowest
