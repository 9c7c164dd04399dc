-- uses: requests
SELECT request_id, table_name, column_name,
       CASE WHEN column_name IN ('phone', 'client_phone', 'trainer_id') THEN
                CASE WHEN verb = 'insert'
                      AND if(column_name = 'trainer_id', trainer_id IS NULL, client_phone IS NULL)
                     THEN 'omitted' END
            WHEN json_type(fields, column_name) = 'NULL' THEN 'null'
            WHEN verb = 'insert' AND NOT json_exists(fields, column_name) THEN 'omitted'
       END AS problem
FROM requests
JOIN (VALUES
    ('client_profile', 'phone'), ('client_profile', 'age'), ('review', 'client_phone'),
    ('schedule_trainer', 'trainer_id'), ('schedule_trainer', 'day'),
    ('schedule_trainer', 'start_at'), ('schedule_trainer', 'finish_at')
) AS required(table_name, column_name) USING (table_name)
WHERE verb IN ('insert', 'update') AND fields IS NOT NULL AND problem IS NOT NULL
