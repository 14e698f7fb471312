-- uses: two_loads
SELECT group_id, user_id, true AS is_admin, registration_dt AS admin_from, l.load_dt,
    's3' AS load_src
FROM loads l JOIN l_admins a ON a.load_dt <= l.load_dt JOIN h_groups USING (group_id)
