-- The keys of all tables that have children, as text.
SELECT 'trainer' AS parent, trainer_id::VARCHAR AS parent_key FROM trainer
UNION ALL SELECT 'client_profile', phone FROM client_profile
UNION ALL SELECT 'schedule_trainer', schedule_id::VARCHAR FROM schedule_trainer
UNION ALL SELECT 'schedule_client', slot_id::VARCHAR FROM schedule_client
UNION ALL SELECT 'training_package', package_id::VARCHAR FROM training_package
UNION ALL SELECT 'discount', discount_id::VARCHAR FROM discount
