-- uses: staged_facts, membership_changes
SELECT *,
    sum(joins - leaves) OVER (PARTITION BY group_id ORDER BY month_start)::BIGINT AS members_at_end
FROM (
    SELECT group_id, date_trunc('month', datetime)::DATE AS month_start,
        count(*) FILTER (inside) AS joins, count(*) FILTER (NOT inside) AS leaves
    FROM changes GROUP BY ALL
)
