-- uses: request_keys, parent_keys
-- The stored parent rows that at least one request wants deleted.
SELECT parent, parent_key
FROM parent_keys
SEMI JOIN request_keys ON verb = 'delete' AND table_name = parent AND row_key = parent_key
