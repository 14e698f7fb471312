-- uses: staged_facts
SELECT group_id, count(DISTINCT user_id) AS added_users,
    count(DISTINCT user_id) FILTER (wrote) AS wrote_anywhere,
    count(DISTINCT user_id) FILTER (message_id IS NOT NULL) AS posted_in_group,
    count(DISTINCT user_id) FILTER (message_ts BETWEEN added_dt AND added_dt + INTERVAL 168 HOUR)
        AS posted_within_week
FROM members LEFT JOIN posts USING (user_id, group_id) WHERE added GROUP BY group_id
