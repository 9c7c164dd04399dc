SELECT session_id, 'slot_mismatch' AS rule
FROM training_session AS session JOIN schedule_client AS booking USING (slot_id)
WHERE session.schedule_id <> booking.schedule_id
UNION ALL
SELECT session_id, 'foreign_package'
FROM training_session
JOIN schedule_client AS booking USING (slot_id)
JOIN training_package AS package USING (package_id)
WHERE package.client_phone <> booking.client_phone
UNION ALL
SELECT session_id, 'expired_package'
FROM training_session JOIN schedule_trainer USING (schedule_id) JOIN training_package USING (package_id)
WHERE day > valid
UNION ALL
SELECT session_id, 'cancelled_booking'
FROM training_session AS session JOIN schedule_client AS booking USING (slot_id)
WHERE session.status = 'Completed' AND booking.status = 'Cancelled'
UNION ALL
SELECT session_id, 'repeated_booking'
FROM training_session
WHERE slot_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY slot_id ORDER BY session_id) > 1
