SELECT table_name, column_name, spelling,
       first(spelling) OVER (PARTITION BY table_name, column_name, trim(lower(spelling), ' ')
                             ORDER BY count(*) DESC, spelling) AS usual_spelling,
       count(*) AS row_count
FROM (
    SELECT 'client_profile', 'country_name', country_name FROM client_profile
    UNION ALL SELECT 'client_profile', 'gender', gender FROM client_profile
    UNION ALL SELECT 'client_profile', 'goal', goal FROM client_profile
    UNION ALL SELECT 'schedule_trainer', 'location', location FROM schedule_trainer
    UNION ALL SELECT 'schedule_client', 'status', status FROM schedule_client
    UNION ALL SELECT 'training_session', 'type_session', type_session FROM training_session
    UNION ALL SELECT 'training_session', 'status', status FROM training_session
    UNION ALL SELECT 'payment', 'method', method FROM payment
    UNION ALL SELECT 'payment', 'status', status FROM payment
    UNION ALL SELECT 'news', 'source', source FROM news
) AS categories(table_name, column_name, spelling)
GROUP BY table_name, column_name, spelling
QUALIFY spelling <> usual_spelling
