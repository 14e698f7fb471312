WITH delivered AS (
    SELECT DISTINCT ON (id, batch_dt) id, batch_dt, admin_id
    FROM stg_groups ORDER BY admin_id DESC NULLS LAST
),
replaced AS (
    SELECT *, (
        SELECT min(later.batch_dt) FROM delivered later
        WHERE later.id = d.id AND later.batch_dt > d.batch_dt
            AND later.admin_id IS DISTINCT FROM d.admin_id
    ) AS valid_to
    FROM delivered d WHERE admin_id IS NOT NULL
)
SELECT id AS group_id, admin_id, min(batch_dt) AS valid_from, valid_to
FROM replaced GROUP BY id, admin_id, valid_to
