-- uses: requests, request_keys, check_value_types, check_not_null, requested_links, parent_keys
-- Every insert and update of a known table with its first fault, which is null if it is sound.
SELECT *,
       CASE WHEN fields IS NULL THEN 'unreadable'
            WHEN request_id IN (SELECT request_id FROM check_value_types) THEN 'bad_value'
            WHEN request_id IN (SELECT request_id FROM check_not_null) THEN 'missing_value'
            WHEN verb = 'update' AND row_key IS NULL THEN 'missing_value'
            WHEN request_id IN (
                SELECT request_id FROM requested_links ANTI JOIN parent_keys USING (parent, parent_key)
            ) THEN 'no_parent'
       END AS fault,
       row_number() OVER (ORDER BY issued_at, request_id) AS turn
FROM requests
JOIN request_keys USING (request_id, verb, table_name)
WHERE known AND verb <> 'delete'
