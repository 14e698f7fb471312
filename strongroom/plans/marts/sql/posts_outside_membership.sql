-- uses: staged_facts, membership_changes
SELECT message_id, p.user_id, p.group_id, message_ts,
    if(inside IS NULL, 'not_joined', 'after_leaving') AS reason, datetime AS left_dt
FROM posts p ASOF LEFT JOIN states s
    ON s.user_id = p.user_id AND s.group_id = p.group_id AND message_ts >= datetime
WHERE message_ts IS NOT NULL AND inside IS NOT TRUE
