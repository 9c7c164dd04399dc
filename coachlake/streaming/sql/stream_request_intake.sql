-- uses: requests, request_keys, checked_writes
SELECT table_name, verb,
       CASE WHEN NOT known THEN 'unknown'
            WHEN verb = 'delete' AND row_key IS NULL THEN 'missing_value'
            ELSE ifnull(fault, 'accepted') END AS outcome,
       count(*) AS requests, max(issued_at) AS last_issued_at
FROM requests
JOIN request_keys USING (request_id, verb, table_name)
LEFT JOIN (SELECT request_id, fault FROM checked_writes) USING (request_id)
GROUP BY ALL
