-- uses: staged_facts
WITH RECURSIVE entries AS (
    SELECT DISTINCT ON (group_id, user_id) * FROM known_log
    WHERE event IN ('add', 'create') AND datetime IS NOT NULL
    ORDER BY datetime, user_id_from NULLS FIRST
),
parents AS (
    SELECT e.group_id, e.user_id, p.user_id AS parent_id
    FROM entries e LEFT JOIN entries p
        ON p.group_id = e.group_id AND p.user_id = e.user_id_from AND p.datetime < e.datetime
),
chains AS (
    SELECT *, user_id AS root_id, 0 AS depth FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT p.*, root_id, depth + 1
    FROM chains c JOIN parents p ON p.group_id = c.group_id AND p.parent_id = c.user_id
)
SELECT *, count(*) OVER (PARTITION BY group_id, root_id) AS chain_size FROM chains
