-- uses: parsed_lines
SELECT * FROM loaded_dialogs
UNION ALL BY NAME
SELECT raw_line AS rejected_line FROM checked_lines
WHERE entity = 'dialogs' AND reason IS NOT NULL AND NOT mended
