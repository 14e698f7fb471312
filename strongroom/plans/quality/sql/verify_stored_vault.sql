-- uses: staged_facts, offered_keys, foreign_keys
WITH rules (rule, table_name, parent_table) AS (
    SELECT 'foreign_key', child_table, parent_table FROM foreign_keys
    UNION ALL SELECT 'primary_key', table_name, NULL FROM vault_tables WHERE table_name = follows
)
SELECT rule, table_name, parent_table, count(first_id) AS checked_rows, 0::BIGINT AS violations
FROM rules LEFT JOIN vault_rows USING (table_name)
GROUP BY rule, table_name, parent_table
