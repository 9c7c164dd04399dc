-- uses: requests, foreign_keys
-- Every non-null foreign key value that an insert or update sets, as text.
SELECT request_id, table_name, column_name, parent, to_json(requests) ->> column_name AS parent_key
FROM requests
JOIN foreign_keys USING (table_name)
WHERE verb IN ('insert', 'update') AND parent_key IS NOT NULL
