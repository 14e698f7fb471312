-- uses: parsed_lines
SELECT entity, file_name,
    row_number() OVER (PARTITION BY entity, file_name ORDER BY line_id)::INTEGER AS line_no,
    raw_line
FROM split_lines QUALIFY line_no <= 10
