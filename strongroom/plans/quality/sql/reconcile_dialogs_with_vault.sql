-- uses: staged_facts
WITH staged AS (SELECT * EXCLUDE (batch_dt) FROM stg_dialogs),
rebuilt AS (
    SELECT message_id, t.message_ts, message_from, message_to, message, group_id AS message_group
    FROM staged JOIN message_times t USING (message_id) LEFT JOIN group_messages USING (message_id)
)
SELECT 'staging_only' AS side, * FROM (FROM staged EXCEPT FROM rebuilt)
UNION ALL SELECT 'vault_only', * FROM (FROM rebuilt EXCEPT FROM staged)
