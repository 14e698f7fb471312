-- uses: staged_facts
SELECT group_id, user_id,
    row_number() OVER (PARTITION BY group_id ORDER BY messages DESC, user_id)::INTEGER
        AS poster_rank,
    messages, messages / total AS message_share,
    EXISTS (FROM stg_groups WHERE id = group_id AND admin_id = user_id) AS is_admin
FROM (SELECT group_id, user_id, count(*) AS messages FROM posts GROUP BY ALL)
JOIN (SELECT group_id, count(*) AS total FROM group_messages GROUP BY ALL) USING (group_id)
QUALIFY poster_rank <= 3
