-- uses: checked_writes
-- The stored row counts as a first edit that sets every column.
WITH edits AS (
    SELECT phone, 0 AS turn, trainer_id, to_json(client_profile)::VARCHAR AS fields FROM client_profile
    UNION ALL
    SELECT client_phone, turn, trainer_id, fields
    FROM checked_writes
    WHERE table_name = 'client_profile' AND fault IS NULL
    QUALIFY bool_or(verb = 'insert') OVER (PARTITION BY client_phone ORDER BY turn)
         OR client_phone IN (SELECT phone FROM client_profile)
)
SELECT phone,
       arg_max(trainer_id, turn) FILTER (trainer_id IS NOT NULL) AS trainer_id,
       arg_max(fields, turn) FILTER (json_exists(fields, 'country_name')) ->> 'country_name'
           AS country_name,
       arg_max(fields, turn) FILTER (json_exists(fields, 'first_name_client')) ->> 'first_name_client'
           AS first_name_client,
       arg_max(fields, turn) FILTER (json_exists(fields, 'last_name_client')) ->> 'last_name_client'
           AS last_name_client,
       (arg_max(fields, turn) FILTER (json_exists(fields, 'age')) ->> 'age')::SMALLINT AS age,
       arg_max(fields, turn) FILTER (json_exists(fields, 'gender')) ->> 'gender' AS gender,
       arg_max(fields, turn) FILTER (json_exists(fields, 'notes_client')) ->> 'notes_client'
           AS notes_client,
       arg_max(fields, turn) FILTER (json_exists(fields, 'goal')) ->> 'goal' AS goal,
       count(*) FILTER (turn > 0) AS applied_requests
FROM edits
GROUP BY phone
