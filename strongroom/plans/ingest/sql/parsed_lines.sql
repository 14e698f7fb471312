-- Shared table expressions: every archived line, split, checked and typed.
layout (entity, place, name, kind, required, max_bytes) AS (
    VALUES
    ('users', 1, 'id', 'integer', true, NULL),
    ('users', 2, 'chat_name', 'text', false, 200),
    ('users', 3, 'registration_dt', 'timestamp', false, NULL),
    ('users', 4, 'country', 'text', false, 200),
    ('users', 5, 'age', 'integer', false, NULL),
    ('groups', 1, 'id', 'integer', true, NULL),
    ('groups', 2, 'admin_id', 'integer', false, NULL),
    ('groups', 3, 'group_name', 'text', false, 100),
    ('groups', 4, 'registration_dt', 'timestamp', false, NULL),
    ('groups', 5, 'is_private', 'boolean', false, NULL),
    ('dialogs', 1, 'message_id', 'integer', true, NULL),
    ('dialogs', 2, 'message_ts', 'timestamp', false, NULL),
    ('dialogs', 3, 'message_from', 'integer', false, NULL),
    ('dialogs', 4, 'message_to', 'integer', false, NULL),
    ('dialogs', 5, 'message', 'text', false, 1000),
    ('dialogs', 6, 'message_group', 'integer', false, NULL),
    ('group_log', 1, 'group_id', 'integer', false, NULL),
    ('group_log', 2, 'user_id', 'integer', false, NULL),
    ('group_log', 3, 'user_id_from', 'integer', false, NULL),
    ('group_log', 4, 'event', 'text', false, 100),
    ('group_log', 5, 'datetime', 'timestamp', false, NULL)
),
split_lines AS (
    SELECT *, list_transform(
        regexp_extract_all(',' || raw_line, ',((?:\\[\\,]|[^,])*)', 1),
        lambda field: regexp_replace(field, '\\([\\,])', '\1', 'g')
    ) AS fields
    FROM (
        SELECT 'users' AS entity, * FROM users_csv
        UNION ALL SELECT 'groups', * FROM groups_csv
        UNION ALL SELECT 'dialogs', * FROM dialogs_csv
        UNION ALL SELECT 'group_log', * FROM group_log_csv
    )
),
-- A dialog line with too many fields is read a second time, with the surplus as its message.
readings AS (
    SELECT *, false AS mended FROM split_lines
    UNION ALL
    SELECT * EXCLUDE (middle) REPLACE (
        fields[:4] || [if(middle LIKE '"%"', replace(middle[2:-2], '""', '"'), middle), fields[-1]]
        AS fields
    ), true
    FROM (
        SELECT *, array_to_string(fields[5:-2], ',') AS middle
        FROM split_lines WHERE entity = 'dialogs' AND len(fields) > 6
    )
),
field_values AS (
    SELECT *, nullif(fields[place], '') AS written,
        CASE
            WHEN kind = 'integer' AND written SIMILAR TO '[+-]?[0-9]+'
                THEN TRY_CAST(written AS BIGINT)::VARCHAR
            WHEN kind = 'timestamp' AND written NOT LIKE '0000%'
                AND written SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?'
                THEN TRY_CAST(written AS TIMESTAMP)::VARCHAR
            WHEN kind = 'boolean' AND lower(written) IN ('t', 'true', 'y', 'yes', '1') THEN 'true'
            WHEN kind = 'boolean' AND lower(written) IN ('f', 'false', 'n', 'no', '0') THEN 'false'
            WHEN kind = 'text' AND strlen(written) <= max_bytes THEN written
            WHEN kind = 'text' THEN left(written, len(list_filter(
                range(1, max_bytes + 1), lambda size: strlen(left(written, size)) <= max_bytes
            )))
        END AS loaded
    FROM readings JOIN layout USING (entity)
),
checked_lines AS (
    SELECT entity, line_id, file_name, raw_line, mended, len(fields)::INTEGER AS field_count,
        list(loaded ORDER BY place) AS v,
        if(len(fields) <> count(*), 'field_count',
            arg_min(name, place) FILTER (loaded IS NULL AND (required OR written IS NOT NULL))
        ) AS reason
    FROM field_values GROUP BY entity, line_id, file_name, raw_line, mended, fields
),
loaded_users AS (
    SELECT v[1]::BIGINT AS id, v[2] AS chat_name, v[3]::TIMESTAMP AS registration_dt,
        v[4] AS country, v[5]::BIGINT AS age
    FROM checked_lines WHERE entity = 'users' AND reason IS NULL
),
loaded_groups AS (
    SELECT v[1]::BIGINT AS id, v[2]::BIGINT AS admin_id, v[3] AS group_name,
        v[4]::TIMESTAMP AS registration_dt, v[5]::BOOLEAN AS is_private
    FROM checked_lines WHERE entity = 'groups' AND reason IS NULL
),
typed_dialogs AS (
    SELECT line_id, mended, v[1]::BIGINT AS message_id, v[2]::TIMESTAMP AS message_ts,
        v[3]::BIGINT AS message_from, v[4]::BIGINT AS message_to, v[5] AS message,
        v[6]::BIGINT AS message_group
    FROM checked_lines WHERE entity = 'dialogs' AND reason IS NULL
),
loaded_dialogs AS (
    SELECT * EXCLUDE (line_id, mended) FROM typed_dialogs WHERE NOT mended
),
loaded_log AS (
    SELECT v[1]::BIGINT AS group_id, v[2]::BIGINT AS user_id, v[3]::BIGINT AS user_id_from,
        v[4] AS event, v[5]::TIMESTAMP AS datetime
    FROM checked_lines WHERE entity = 'group_log' AND reason IS NULL
)
