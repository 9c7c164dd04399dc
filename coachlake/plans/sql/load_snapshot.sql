-- uses: stored_links, parent_keys
WITH RECURSIVE quarantined(table_name, row_key) AS (
    (
        SELECT table_name, row_key FROM stored_links ANTI JOIN parent_keys USING (parent, parent_key)
        UNION
        SELECT 'news', news_id::VARCHAR
        FROM news
        WHERE trainer_id IS NOT NULL AND title IS NOT NULL AND date_news IS NOT NULL
        QUALIFY news_id > min(news_id) OVER (PARTITION BY trainer_id, title, date_news)
    )
    UNION
    SELECT link.table_name, link.row_key
    FROM quarantined
    JOIN stored_links AS link ON parent = quarantined.table_name AND parent_key = quarantined.row_key
), sizes(table_name, rows_read) AS (
    SELECT 'trainer', count(*) FROM trainer
    UNION ALL SELECT 'client_profile', count(*) FROM client_profile
    UNION ALL SELECT 'schedule_trainer', count(*) FROM schedule_trainer
    UNION ALL SELECT 'schedule_client', count(*) FROM schedule_client
    UNION ALL SELECT 'training_package', count(*) FROM training_package
    UNION ALL SELECT 'training_session', count(*) FROM training_session
    UNION ALL SELECT 'discount', count(*) FROM discount
    UNION ALL SELECT 'payment', count(*) FROM payment
    UNION ALL SELECT 'progress', count(*) FROM progress
    UNION ALL SELECT 'review', count(*) FROM review
    UNION ALL SELECT 'news', count(*) FROM news
)
SELECT table_name, rows_read, rows_read - count(row_key) AS rows_loaded,
       count(row_key) AS rows_quarantined
FROM sizes
LEFT JOIN quarantined USING (table_name)
GROUP BY table_name, rows_read
