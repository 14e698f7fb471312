-- Shared table expressions: each user's state in each group, and the instants that change it.
states AS (
    SELECT user_id, group_id, datetime, bool_and(event <> 'leave') AS inside
    FROM known_log WHERE event IN ('add', 'create', 'leave') AND datetime IS NOT NULL GROUP BY ALL
),
changes AS (
    FROM states
    QUALIFY inside <> lag(inside, 1, false) OVER (PARTITION BY user_id, group_id ORDER BY datetime)
)
