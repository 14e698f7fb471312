SELECT DISTINCT ON (id) id AS group_id, admin_id, group_name, is_private,
    min(registration_dt) OVER whole_group AS registration_dt,
    min(batch_dt) OVER whole_group AS first_batch_dt, batch_dt AS last_batch_dt
FROM stg_groups WINDOW whole_group AS (PARTITION BY id)
ORDER BY batch_dt DESC, admin_id DESC NULLS LAST, group_name DESC NULLS LAST,
    is_private DESC NULLS LAST
