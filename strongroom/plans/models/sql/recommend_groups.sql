-- uses: staged_facts
WITH past AS (FROM members WHERE added_dt < TIMESTAMP '2024-01-01'),
list_lengths AS (
    SELECT user_id, least(10, (SELECT count(DISTINCT group_id) FROM past) - count(*)) AS length
    FROM past GROUP BY user_id
)
SELECT user_id, unnest(range(1, length + 1))::INTEGER AS suggestion_rank FROM list_lengths
