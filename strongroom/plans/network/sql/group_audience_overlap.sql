-- uses: staged_facts
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY group_id) AS size FROM members)
SELECT a.group_id, b.group_id AS other_group_id, count(*) AS shared_members,
    count(*) / (a.size + b.size - count(*)) AS overlap,
    row_number() OVER (PARTITION BY a.group_id ORDER BY count(*) DESC, b.group_id)::INTEGER
        AS overlap_rank
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.group_id <> b.group_id
GROUP BY a.group_id, b.group_id, a.size, b.size QUALIFY overlap_rank <= 5
