-- uses: staged_facts
SELECT group_id, count(*) AS members_estimate, count(*) FILTER (added) AS added_estimate,
    count(*) FILTER (wrote) AS writers_estimate
FROM members GROUP BY group_id
