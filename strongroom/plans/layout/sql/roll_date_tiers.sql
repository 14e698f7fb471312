WITH placed AS (
    SELECT id, as_of,
        CASE
            WHEN datetime IS NULL THEN 'none'
            WHEN date_diff('year', datetime, as_of) >= 2 THEN 'year'
            WHEN date_diff('month', datetime, as_of) >= 3 THEN 'month'
            ELSE 'day'
        END AS tier,
        date_trunc(nullif(tier, 'none'), datetime)::DATE AS tier_start
    FROM stg_group_log, (VALUES (DATE '2024-07-01'), (DATE '2025-01-15')) dates (as_of)
)
SELECT o.tier AS old_tier, o.tier_start AS old_start, n.tier AS new_tier, n.tier_start AS new_start,
    count(*) AS row_count, o.tier_start IS DISTINCT FROM n.tier_start AS moved
FROM placed o JOIN placed n ON o.id = n.id AND o.as_of < n.as_of GROUP BY ALL
