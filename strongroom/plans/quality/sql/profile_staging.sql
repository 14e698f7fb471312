WITH cells AS (
    SELECT 'stg_users' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_users)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'stg_groups', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_groups)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'stg_dialogs', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_dialogs)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'stg_group_log', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_group_log)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL),
declared AS (
    SELECT 'stg_users' AS table_name, * FROM (DESCRIBE stg_users)
    UNION ALL SELECT 'stg_groups', * FROM (DESCRIBE stg_groups)
    UNION ALL SELECT 'stg_dialogs', * FROM (DESCRIBE stg_dialogs)
    UNION ALL SELECT 'stg_group_log', * FROM (DESCRIBE stg_group_log)
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
    count(cell) AS distinct_count, coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
    (max(strlen(cell)) FILTER (column_type = 'VARCHAR'))::INTEGER AS max_bytes
FROM declared LEFT JOIN counted USING (table_name, column_name) GROUP BY table_name, column_name
