-- uses: parsed_lines
SELECT entity, line_id, name AS column_name, strlen(written)::INTEGER AS original_bytes,
    strlen(loaded)::INTEGER AS kept_bytes, loaded AS kept_text
FROM field_values JOIN checked_lines USING (entity, line_id, mended)
WHERE reason IS NULL AND NOT mended AND strlen(written) > max_bytes
