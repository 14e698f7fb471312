-- uses: parsed_lines
WITH oldest AS (
    SELECT id FROM loaded_groups GROUP BY id ORDER BY min(registration_dt) NULLS FIRST, id LIMIT 10
),
counts AS (
    SELECT group_id, count(DISTINCT user_id) FILTER (event = 'add') AS added,
        nullif(count(DISTINCT message_from), 0) AS writers
    FROM loaded_log
    LEFT JOIN (SELECT DISTINCT message_from FROM loaded_dialogs) ON message_from = user_id
    WHERE group_id IN (FROM oldest) AND user_id IN (SELECT id FROM loaded_users) GROUP BY group_id
)
SELECT group_id, added AS cnt_added_users, writers AS cnt_users_in_group_with_messages,
    (2000 * writers + added) // (2 * added) / 10 AS group_conversion
FROM counts WHERE added > 0
