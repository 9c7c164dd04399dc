-- uses: delete_targets, delete_blockers
SELECT parent, parent_key FROM delete_targets
EXCEPT SELECT table_name, row_key FROM delete_blockers
