-- uses: two_loads
SELECT user_id, chat_name, l.load_dt, 's3' AS load_src
FROM loads l JOIN h_users h ON h.load_dt <= l.load_dt
LEFT JOIN user_rows r ON id = user_id AND r.load_dt = l.load_dt
