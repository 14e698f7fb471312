-- uses: parsed_lines
SELECT * EXCLUDE (mended) FROM typed_dialogs WHERE mended
