-- Liveness spreads from the current rows along every way of holding, to any depth.
WITH RECURSIVE aged(table_name, row_id, old) AS (
    FROM (
        SELECT 'schedule_trainer', schedule_id, day < '2025-01-01' FROM schedule_trainer
        UNION ALL SELECT 'training_package', package_id, valid < '2025-01-01' FROM training_package
        UNION ALL SELECT 'payment', payment_id, date_payment < '2025-01-01' FROM payment
        UNION ALL SELECT 'schedule_client', slot_id, day < '2025-01-01'
                  FROM schedule_client LEFT JOIN schedule_trainer USING (schedule_id)
        UNION ALL SELECT 'training_session', session_id, day < '2025-01-01'
                  FROM training_session LEFT JOIN schedule_trainer USING (schedule_id)
    )
), holds(table_name, row_id, held_table, held_id) AS (
    FROM (
        SELECT 'schedule_client', slot_id, 'schedule_trainer', schedule_id FROM schedule_client
        UNION ALL SELECT 'training_session', session_id, 'schedule_client', slot_id
                  FROM training_session
        UNION ALL SELECT 'training_session', session_id, 'schedule_trainer', schedule_id
                  FROM training_session
        UNION ALL SELECT 'training_session', session_id, 'training_package', package_id
                  FROM training_session
        UNION ALL SELECT 'training_package', package_id, 'training_session', session_id
                  FROM training_session
        UNION ALL SELECT 'payment', payment_id, 'training_package', package_id FROM payment
        UNION ALL SELECT 'training_package', package_id, 'payment', payment_id FROM payment
    )
), live(table_name, row_id) AS (
    SELECT table_name, row_id FROM aged WHERE old IS NOT TRUE
    UNION
    SELECT held_table, held_id
    FROM live JOIN holds USING (table_name, row_id)
    JOIN aged ON aged.table_name = held_table AND aged.row_id = held_id
)
SELECT table_name, row_id,
       CASE WHEN old IS NOT TRUE THEN 'current' WHEN live.row_id IS NULL THEN 'archived'
            ELSE 'held' END AS state
FROM aged LEFT JOIN live USING (table_name, row_id)
