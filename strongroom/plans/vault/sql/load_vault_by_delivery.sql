-- uses: staged_facts, offered_keys
WITH taken AS (FROM offered WHERE loadable_dt = batch_dt),
stored_keys AS (
    SELECT d.batch_dt AS load_dt, table_name AS follows, min(t.batch_dt) = d.batch_dt AS is_new,
        count(*) FILTER (t.batch_dt = d.batch_dt) AS staged_rows,
        count(DISTINCT event) FILTER (t.batch_dt = d.batch_dt) AS events
    FROM deliveries d JOIN taken t ON t.batch_dt <= d.batch_dt
    GROUP BY d.batch_dt, table_name, first_id, second_id
),
added AS (
    SELECT batch_dt AS load_dt, table_name, coalesce(sum(CASE
        WHEN k.follows IS NULL THEN 0
        WHEN grain = 'row' THEN greatest(staged_rows, 1)
        WHEN grain = 'event' THEN events
        WHEN is_new OR table_name = 's_admins' THEN 1
    END), 0)::BIGINT AS rows_added
    FROM (FROM deliveries, vault_tables) t
    LEFT JOIN stored_keys k ON k.load_dt = batch_dt AND k.follows = t.follows
    GROUP BY batch_dt, table_name
)
SELECT *, sum(rows_added) OVER (PARTITION BY table_name ORDER BY load_dt)::BIGINT AS rows_total
FROM added
