-- uses: parsed_lines
SELECT * FROM loaded_groups
