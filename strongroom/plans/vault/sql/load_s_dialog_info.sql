-- uses: two_loads
SELECT h.message_id, message, message_from, message_to, l.load_dt, 's3' AS load_src
FROM loads l JOIN h_dialogs h ON h.load_dt <= l.load_dt
LEFT JOIN dialog_rows r ON r.message_id = h.message_id AND r.load_dt = l.load_dt
