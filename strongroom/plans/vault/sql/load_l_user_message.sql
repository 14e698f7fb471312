-- uses: two_loads
SELECT user_id, message_id, min(r.load_dt) AS load_dt, 's3' AS load_src
FROM dialog_rows r JOIN h_users u ON user_id = message_from AND u.load_dt <= r.load_dt
GROUP BY ALL
