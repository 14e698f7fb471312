-- Shared table expression: the vault's references, and which part of the child's key each is.
foreign_keys (child_table, parent_table, part) AS (
    VALUES ('l_user_message', 'h_dialogs', 'first'), ('l_user_message', 'h_users', 'second'),
        ('l_groups_dialogs', 'h_groups', 'first'), ('l_groups_dialogs', 'h_dialogs', 'second'),
        ('l_admins', 'h_groups', 'first'), ('l_admins', 'h_users', 'second'),
        ('l_user_group_activity', 'h_users', 'first'),
        ('l_user_group_activity', 'h_groups', 'second')
    UNION ALL SELECT table_name, follows, 'whole' FROM vault_tables WHERE table_name <> follows
)
