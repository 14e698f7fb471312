-- uses: parsed_lines
SELECT entity, line_id, file_name, raw_line, field_count, reason
FROM checked_lines WHERE reason IS NOT NULL AND NOT mended
