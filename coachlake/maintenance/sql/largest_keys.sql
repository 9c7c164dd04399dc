SELECT 'trainer' AS table_name, ifnull(max(trainer_id), 0) AS largest FROM trainer
UNION ALL SELECT 'schedule_trainer', ifnull(max(schedule_id), 0) FROM schedule_trainer
UNION ALL SELECT 'schedule_client', ifnull(max(slot_id), 0) FROM schedule_client
UNION ALL SELECT 'training_package', ifnull(max(package_id), 0) FROM training_package
UNION ALL SELECT 'training_session', ifnull(max(session_id), 0) FROM training_session
UNION ALL SELECT 'discount', ifnull(max(discount_id), 0) FROM discount
UNION ALL SELECT 'payment', ifnull(max(payment_id), 0) FROM payment
UNION ALL SELECT 'progress', ifnull(max(progress_id), 0) FROM progress
UNION ALL SELECT 'news', ifnull(max(news_id), 0) FROM news
