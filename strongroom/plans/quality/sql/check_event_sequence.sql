-- uses: staged_facts
WITH instants AS (
    SELECT user_id, group_id, datetime,
        bool_or(event <> 'leave') AS enters, bool_or(event = 'leave') AS leaves
    FROM known_log WHERE event IN ('add', 'create', 'leave') AND datetime IS NOT NULL GROUP BY ALL
)
SELECT user_id, group_id, datetime AS event_dt,
    CASE
        WHEN enters AND leaves THEN 'enter_and_leave_at_once'
        WHEN enters THEN 'enter_while_inside'
        ELSE 'leave_while_outside'
    END AS fault
FROM instants
QUALIFY (enters AND leaves)
    OR leaves = lag(leaves, 1, true) OVER (PARTITION BY user_id, group_id ORDER BY datetime)
