-- uses: staged_facts
SELECT group_id, cnt_added_users FROM conversions JOIN oldest_groups USING (group_id)
