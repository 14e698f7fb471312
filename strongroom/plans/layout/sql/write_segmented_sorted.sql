SELECT message_id, message_ts, message_from, batch_dt FROM stg_dialogs
