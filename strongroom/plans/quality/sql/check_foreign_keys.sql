-- uses: staged_facts, offered_keys, foreign_keys
WITH children AS (
    SELECT child_table, parent_table, if(part = 'second', second_id, first_id) AS a,
        if(part = 'whole', second_id, NULL) AS b
    FROM foreign_keys LEFT JOIN vault_rows ON table_name = child_table
),
old_parents AS (FROM vault_rows WHERE loadable_dt <= TIMESTAMP '2024-01-01')
SELECT child_table, parent_table, count(a) AS child_rows, count(a) - count(first_id) AS orphan_rows,
    count(DISTINCT (a, b)) FILTER (a IS NOT NULL AND first_id IS NULL) AS missing_parents
FROM children LEFT JOIN old_parents
    ON table_name = parent_table AND first_id = a AND second_id IS NOT DISTINCT FROM b
GROUP BY child_table, parent_table
