-- uses: two_loads
SELECT group_id, group_name, l.load_dt, 's3' AS load_src
FROM loads l JOIN h_groups h ON h.load_dt <= l.load_dt
LEFT JOIN group_rows r ON id = group_id AND r.load_dt = l.load_dt
