-- uses: two_loads
SELECT *, 's3' AS load_src FROM h_dialogs
