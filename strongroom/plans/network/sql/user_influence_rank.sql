-- uses: staged_facts
WITH RECURSIVE edges AS (
    SELECT src, dst, count(*) / sum(count(*)) OVER (PARTITION BY src) AS share
    FROM direct_messages GROUP BY src, dst
),
scores AS (
    SELECT 0 AS step, user_id, 1 / count(*) OVER () AS score FROM known_users
    UNION ALL
    SELECT step + 1, user_id, 0.15 / count(*) OVER () + 0.85 * (
        coalesce(inflow, 0)
        + sum(if(user_id IN (SELECT src FROM edges), 0, score)) OVER () / count(*) OVER ()
    )
    FROM scores LEFT JOIN (
        SELECT dst, sum(score * share) AS inflow
        FROM scores JOIN edges ON src = user_id GROUP BY dst
    ) ON dst = user_id
    WHERE step < 20
)
SELECT user_id, score FROM scores WHERE step = 20
