-- uses: staged_facts
SELECT user_id, group_id, added_dt,
    count(*) FILTER (message_ts BETWEEN added_dt AND added_dt + INTERVAL 720 HOUR) > 0 AS label
FROM members LEFT JOIN posts USING (user_id, group_id)
WHERE added_dt::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-05-31'
GROUP BY user_id, group_id, added_dt
