-- uses: parsed_lines
SELECT entity, count(line_id) AS lines_read,
    count(line_id) FILTER (reason IS NULL) AS rows_loaded,
    count(reason) AS rows_rejected,
    count(DISTINCT v[1]) FILTER (reason IS NULL) AS distinct_ids
FROM (VALUES ('users'), ('groups'), ('dialogs')) entities (entity)
LEFT JOIN (FROM checked_lines WHERE NOT mended) USING (entity)
GROUP BY entity
