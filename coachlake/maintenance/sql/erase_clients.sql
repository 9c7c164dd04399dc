-- uses: delete_targets, stored_links
WITH RECURSIVE removed(table_name, row_key, depth) AS (
    SELECT parent, parent_key, 0 FROM delete_targets WHERE parent = 'client_profile'
    UNION
    SELECT link.table_name, link.row_key, depth + 1
    FROM removed
    JOIN stored_links AS link ON parent = removed.table_name AND parent_key = removed.row_key
)
SELECT table_name, row_key, min(depth) AS depth FROM removed GROUP BY ALL
