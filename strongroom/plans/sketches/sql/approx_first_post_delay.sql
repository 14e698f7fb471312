-- uses: staged_facts
WITH delays AS (
    SELECT date_trunc('month', added_dt)::DATE AS add_month,
        (epoch_us(min(message_ts)) - epoch_us(added_dt)) // 1000000 AS delay
    FROM members JOIN posts USING (user_id, group_id)
    WHERE message_ts >= added_dt GROUP BY user_id, group_id, added_dt
)
SELECT add_month, count(*) AS pairs, quantile_disc(delay, 0.5) AS p50_seconds,
    quantile_disc(delay, 0.9) AS p90_seconds, quantile_disc(delay, 0.99) AS p99_seconds
FROM delays GROUP BY add_month
