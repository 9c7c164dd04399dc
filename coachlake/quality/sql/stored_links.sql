-- uses: foreign_keys
-- Every non-null foreign key value of a stored row, as text.
SELECT table_name, row_key, column_name, parent, content ->> column_name AS parent_key
FROM (
    SELECT 'client_profile' AS table_name, phone AS row_key, to_json(t) AS content FROM client_profile t
    UNION ALL SELECT 'schedule_trainer', schedule_id::VARCHAR, to_json(t) FROM schedule_trainer t
    UNION ALL SELECT 'news', news_id::VARCHAR, to_json(t) FROM news t
    UNION ALL SELECT 'schedule_client', slot_id::VARCHAR, to_json(t) FROM schedule_client t
    UNION ALL SELECT 'training_package', package_id::VARCHAR, to_json(t) FROM training_package t
    UNION ALL SELECT 'progress', progress_id::VARCHAR, to_json(t) FROM progress t
    UNION ALL SELECT 'review', client_phone, to_json(t) FROM review t
    UNION ALL SELECT 'training_session', session_id::VARCHAR, to_json(t) FROM training_session t
    UNION ALL SELECT 'payment', payment_id::VARCHAR, to_json(t) FROM payment t
)
JOIN foreign_keys USING (table_name)
WHERE parent_key IS NOT NULL
