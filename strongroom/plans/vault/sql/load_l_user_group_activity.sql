-- uses: two_loads
SELECT user_id, group_id, min(load_dt) AS load_dt, 's3' AS load_src FROM linked_log GROUP BY ALL
