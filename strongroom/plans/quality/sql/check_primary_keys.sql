-- uses: staged_facts, offered_keys
SELECT table_name, first_id, second_id, count(*) AS copies
FROM offered GROUP BY table_name, first_id, second_id HAVING copies > 1
