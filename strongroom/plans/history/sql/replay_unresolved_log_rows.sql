-- uses: staged_facts
WITH arrivals AS (
    SELECT id, user_id, group_id, batch_dt,
        coalesce(u.known_since, 'infinity') AS user_dt,
        coalesce(g.known_since, 'infinity') AS group_dt
    FROM stg_group_log
    LEFT JOIN known_users u USING (user_id) LEFT JOIN known_groups g USING (group_id)
)
SELECT id, user_id, group_id,
    CASE WHEN user_dt <= batch_dt THEN 'group' WHEN group_dt <= batch_dt THEN 'user' ELSE 'both' END
        AS waiting_for,
    batch_dt AS set_aside_dt, nullif(greatest(user_dt, group_dt), 'infinity') AS resolved_dt
FROM arrivals WHERE greatest(user_dt, group_dt) > batch_dt
