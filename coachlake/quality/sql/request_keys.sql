-- uses: requests
-- Each request with the key of the row that it names, as text.
SELECT request_id, verb, table_name,
       CASE table_name
           WHEN 'trainer' THEN trainer_id::VARCHAR
           WHEN 'client_profile' THEN client_phone
           WHEN 'review' THEN client_phone
           WHEN 'schedule_trainer' THEN schedule_id::VARCHAR
           WHEN 'schedule_client' THEN slot_id::VARCHAR
           WHEN 'training_package' THEN package_id::VARCHAR
           WHEN 'training_session' THEN session_id::VARCHAR
           WHEN 'discount' THEN discount_id::VARCHAR
           WHEN 'payment' THEN payment_id::VARCHAR
           WHEN 'progress' THEN progress_id::VARCHAR
           WHEN 'news' THEN news_id::VARCHAR
       END AS row_key,
       verb IN ('insert', 'update', 'delete') AND table_name IN (
           'trainer', 'client_profile', 'review', 'schedule_trainer', 'schedule_client',
           'training_package', 'training_session', 'discount', 'payment', 'progress', 'news'
       ) AS known
FROM requests
