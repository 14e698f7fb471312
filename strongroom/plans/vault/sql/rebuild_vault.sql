-- uses: staged_facts, offered_keys
-- The two loads miss a key if all its rows come in the first and a parent only in the second.
WITH missed AS (
    SELECT table_name AS follows FROM offered GROUP BY table_name, first_id, second_id
    HAVING bool_and(batch_dt <= '2024-01-01' AND loadable_dt > '2024-01-01')
)
SELECT table_name, count(first_id) AS row_count,
    (SELECT count(*) FROM missed WHERE missed.follows = t.follows) AS keys_gained,
    if(count(first_id) > 0, TIMESTAMP '2024-07-02', NULL) AS first_load_dt
FROM vault_tables t LEFT JOIN vault_rows USING (table_name) GROUP BY table_name, t.follows
