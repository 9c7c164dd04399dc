-- uses: requests, request_keys
SELECT request_id, actor_role, verb, table_name,
       CASE WHEN NOT known THEN 'unknown_request'
            WHEN actor_role = 'admin' THEN NULL
            WHEN actor_role = 'trainer' THEN
                if(verb <> 'delete' AND table_name IN ('client_profile', 'news', 'schedule_trainer'),
                   NULL, 'not_granted')
            WHEN actor_role = 'client' THEN
                if(verb <> 'delete' AND table_name IN ('progress', 'schedule_client', 'payment')
                   OR verb = 'insert' AND table_name = 'review', NULL, 'not_granted')
            ELSE 'unknown_role'
       END AS reason
FROM requests
JOIN request_keys USING (request_id, verb, table_name)
WHERE reason IS NOT NULL
