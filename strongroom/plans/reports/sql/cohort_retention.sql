-- uses: staged_facts
WITH cohorts AS (
    SELECT user_id, date_trunc('month', registration_dt)::DATE AS cohort_month,
        count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM known_users
)
SELECT cohort_month, date_diff('month', cohort_month, message_ts)::INTEGER AS month_offset,
    cohort_size, count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM cohorts JOIN sent USING (user_id) WHERE month_offset >= 0
GROUP BY cohort_month, month_offset, cohort_size
