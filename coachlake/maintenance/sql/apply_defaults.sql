-- uses: requests
SELECT request_id, table_name, column_name,
       if(json_exists(fields, column_name), fields ->> column_name, fallback) AS final_value,
       NOT json_exists(fields, column_name) AS defaulted
FROM requests
JOIN (VALUES
    ('schedule_trainer', 'is_available', 'true'),
    ('schedule_client', 'status', 'Pending'),
    ('training_session', 'status', 'Planned')
) AS declared(table_name, column_name, fallback) USING (table_name)
WHERE verb = 'insert' AND fields IS NOT NULL
