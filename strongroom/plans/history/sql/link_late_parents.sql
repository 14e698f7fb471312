-- uses: staged_facts, offered_keys
SELECT table_name, first_id, second_id FROM offered
GROUP BY ALL
HAVING max(batch_dt) <= TIMESTAMP '2024-01-01' AND min(loadable_dt) > TIMESTAMP '2024-01-01'
