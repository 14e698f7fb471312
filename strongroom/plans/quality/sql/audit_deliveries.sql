WITH staged AS (
    SELECT 'stg_users' AS table_name, id, registration_dt AS dated, batch_dt, to_json(t) AS content
    FROM stg_users t
    UNION ALL SELECT 'stg_groups', id, registration_dt, batch_dt, to_json(t) FROM stg_groups t
    UNION ALL SELECT 'stg_dialogs', message_id, message_ts, batch_dt, to_json(t) FROM stg_dialogs t
),
delivered_keys AS (
    SELECT table_name, batch_dt, count(*) AS copies, count(DISTINCT content) > 1 AS conflicts,
        batch_dt = min(batch_dt) OVER (PARTITION BY table_name, id) AS is_new,
        min(dated) < (
            SELECT max(e.batch_dt) FROM staged e
            WHERE e.table_name = s.table_name AND e.batch_dt < s.batch_dt
        ) AS is_old
    FROM staged s GROUP BY table_name, batch_dt, id
)
SELECT table_name, batch_dt, sum(copies)::BIGINT AS row_count,
    count(*) FILTER (is_new) AS new_keys, count(*) FILTER (NOT is_new) AS resent_keys,
    count(*) FILTER (conflicts) AS conflicting_keys,
    count(*) FILTER (is_new AND is_old) AS late_keys
FROM delivered_keys GROUP BY table_name, batch_dt
