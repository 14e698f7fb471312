WITH ids (source_column, key_id) AS (
    SELECT 'stg_dialogs.message_from', message_from FROM stg_dialogs
    UNION ALL SELECT 'stg_dialogs.message_group', message_group FROM stg_dialogs
    UNION ALL SELECT 'stg_group_log.user_id', user_id FROM stg_group_log
    UNION ALL SELECT 'stg_group_log.group_id', group_id FROM stg_group_log
)
SELECT source_column, key_id, count(*) AS rows_estimate,
    sum(count(*)) OVER (PARTITION BY source_column)::BIGINT AS non_null_rows
FROM ids WHERE key_id IS NOT NULL GROUP BY source_column, key_id
QUALIFY rows_estimate >= 0.0075 * non_null_rows
