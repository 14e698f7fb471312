-- uses: parsed_lines
SELECT entity, file_name, row_number() OVER in_file AS line_no,
    (sum(strlen(raw_line) + 1) OVER in_file - strlen(raw_line) - 1)::BIGINT AS byte_offset,
    raw_line, reason
FROM checked_lines WHERE NOT mended
WINDOW in_file AS (PARTITION BY entity, file_name ORDER BY line_id)
QUALIFY reason IS NOT NULL
