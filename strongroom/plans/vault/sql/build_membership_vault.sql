-- uses: staged_facts
SELECT l.group_id, count(*) AS log_rows, count(DISTINCT k.user_id) AS link_rows,
    count(DISTINCT (k.user_id, k.user_id_from, k.event, k.datetime)) FILTER (k.id IS NOT NULL)
        AS history_rows,
    count(*) - count(k.id) AS unresolved_rows
FROM stg_group_log l LEFT JOIN known_log k ON k.id = l.id GROUP BY l.group_id
