-- uses: staged_facts
SELECT user_id, group_id, user_id_from, event, datetime AS event_dt, min(batch_dt) AS load_dt,
    's3' AS load_src
FROM stg_group_log JOIN known_users u USING (user_id) JOIN known_groups g USING (group_id)
WHERE u.known_since <= batch_dt AND g.known_since <= batch_dt GROUP BY ALL
