-- uses: staged_facts
SELECT group_id, count(*) AS cnt_users_in_group_with_messages
FROM members WHERE wrote GROUP BY group_id
