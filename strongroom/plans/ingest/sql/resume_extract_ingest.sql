-- uses: parsed_lines
SELECT entity, file_name, count(*) - count(reason) AS rows_loaded, count(reason) AS rows_rejected
FROM checked_lines WHERE NOT mended GROUP BY entity, file_name
