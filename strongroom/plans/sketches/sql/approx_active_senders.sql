SELECT grain, date_trunc(nullif(grain, 'all'), message_ts)::DATE AS period_start,
    count(DISTINCT message_from) AS senders_estimate
FROM stg_dialogs, (VALUES ('day'), ('month'), ('year'), ('all')) grains (grain)
WHERE message_ts IS NOT NULL AND message_from IS NOT NULL GROUP BY ALL
