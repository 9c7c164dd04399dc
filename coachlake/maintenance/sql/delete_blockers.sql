-- uses: delete_targets, stored_links
SELECT parent AS table_name, parent_key AS row_key, child_table, child_column, count(*) AS row_count
FROM (
    SELECT parent, parent_key, table_name AS child_table, column_name AS child_column
    FROM stored_links
    WHERE table_name || '.' || column_name
          NOT IN ('client_profile.trainer_id', 'schedule_client.schedule_id')
    UNION ALL
    SELECT 'schedule_trainer', booking.schedule_id::VARCHAR, 'training_session', 'slot_id'
    FROM training_session
    JOIN schedule_client AS booking USING (slot_id)
)
JOIN delete_targets USING (parent, parent_key)
GROUP BY ALL
