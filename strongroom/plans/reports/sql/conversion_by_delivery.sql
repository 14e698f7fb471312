-- uses: staged_facts
WITH oldest AS (
    SELECT d.batch_dt AS as_of, id AS group_id
    FROM deliveries d JOIN stg_groups g ON g.batch_dt <= d.batch_dt GROUP BY as_of, id
    QUALIFY 10 >= row_number() OVER (
        PARTITION BY as_of ORDER BY min(registration_dt) NULLS FIRST, id
    )
),
senders AS (SELECT DISTINCT message_from, batch_dt FROM stg_dialogs),
counts AS (
    SELECT as_of, group_id, count(DISTINCT user_id) FILTER (event = 'add') AS added,
        nullif(count(DISTINCT message_from), 0) AS writers
    FROM oldest JOIN stg_group_log l USING (group_id) JOIN known_users USING (user_id)
    LEFT JOIN senders s ON message_from = user_id AND s.batch_dt <= as_of
    WHERE l.batch_dt <= as_of AND known_since <= as_of GROUP BY as_of, group_id
)
SELECT as_of, group_id, added AS cnt_added_users, writers AS cnt_users_in_group_with_messages,
    (2000 * writers + added) // (2 * added) / 10 AS group_conversion
FROM counts WHERE added > 0
