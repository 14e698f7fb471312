-- uses: staged_facts, offered_keys
SELECT table_name,
    count(*) FILTER (loadable_dt <= TIMESTAMP '2024-01-01') AS first_load_rows,
    count(first_id) - if(table_name LIKE 's%', 0, first_load_rows) AS second_load_rows
FROM vault_tables LEFT JOIN vault_rows USING (table_name) GROUP BY table_name
