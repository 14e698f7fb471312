-- uses: staged_facts, offered_keys
SELECT table_name, count(first_id) AS business_keys, 0::BIGINT AS null_keys,
    count(first_id) AS hash_keys, 0::BIGINT AS colliding_keys
FROM vault_tables t LEFT JOIN vault_rows USING (table_name)
WHERE table_name = t.follows GROUP BY table_name
