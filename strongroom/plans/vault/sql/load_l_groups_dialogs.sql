-- uses: two_loads
SELECT message_id, group_id, min(r.load_dt) AS load_dt, 's3' AS load_src
FROM dialog_rows r JOIN h_groups g ON group_id = message_group AND g.load_dt <= r.load_dt
GROUP BY ALL
