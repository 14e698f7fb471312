-- uses: staged_facts, membership_changes
SELECT user_id, group_id, datetime AS joined_dt, lead(datetime) OVER pair AS left_dt,
    ((row_number() OVER pair + 1) // 2)::INTEGER AS period_no
FROM changes WINDOW pair AS (PARTITION BY user_id, group_id ORDER BY datetime) QUALIFY inside
