SELECT 'client_profile' AS table_name, phone AS row_key, 'impossible_age' AS rule
FROM client_profile WHERE age < 1 OR age > 120
UNION ALL SELECT 'discount', discount_id::VARCHAR, 'impossible_percent'
FROM discount WHERE discount_value < 0 OR discount_value > 100
UNION ALL SELECT 'discount', discount_id::VARCHAR, 'reversed_period'
FROM discount WHERE valid_from > valid_to
UNION ALL SELECT 'schedule_trainer', schedule_id::VARCHAR, 'no_length'
FROM schedule_trainer WHERE start_at >= finish_at
UNION ALL SELECT 'schedule_trainer', schedule_id::VARCHAR, 'longer_than_a_day'
FROM schedule_trainer WHERE start_at + INTERVAL 24 HOURS < finish_at
UNION ALL SELECT 'schedule_trainer', schedule_id::VARCHAR, 'starts_on_another_day'
FROM schedule_trainer WHERE start_at::DATE <> day
UNION ALL SELECT 'training_package', package_id::VARCHAR, 'no_sessions'
FROM training_package WHERE number_sessions < 1
UNION ALL SELECT 'training_package', package_id::VARCHAR, 'no_price'
FROM training_package WHERE price_package <= 0
UNION ALL SELECT 'training_session', session_id::VARCHAR, 'no_length'
FROM training_session WHERE duration <= 0
UNION ALL SELECT 'training_session', session_id::VARCHAR, 'longer_than_a_day'
FROM training_session WHERE duration > 1440
UNION ALL SELECT 'progress', progress_id::VARCHAR, 'no_weight'
FROM progress WHERE weight_client <= 0
UNION ALL SELECT 'review', client_phone, 'impossible_rating'
FROM review WHERE rating < 1 OR rating > 5
