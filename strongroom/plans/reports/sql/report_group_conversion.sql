-- uses: staged_facts
SELECT * FROM conversions JOIN oldest_groups USING (group_id)
