-- uses: two_loads
SELECT DISTINCT user_id, group_id, user_id_from, event, datetime AS event_dt, load_dt,
    's3' AS load_src
FROM linked_log
