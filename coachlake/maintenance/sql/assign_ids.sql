-- uses: requests, largest_keys
SELECT request_id, table_name,
       largest + row_number() OVER (PARTITION BY table_name ORDER BY issued_at, request_id) AS new_id
FROM requests
JOIN largest_keys USING (table_name)
WHERE verb = 'insert'
