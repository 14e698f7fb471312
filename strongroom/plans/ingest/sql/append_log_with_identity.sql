-- uses: parsed_lines
SELECT id AS previous_id, group_id, user_id, user_id_from, event, datetime FROM stg_group_log
UNION ALL SELECT NULL, * FROM loaded_log
