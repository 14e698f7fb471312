-- uses: staged_facts, offered_keys
SELECT table_name, count(first_id) AS row_count
FROM vault_tables LEFT JOIN vault_rows USING (table_name) GROUP BY table_name
