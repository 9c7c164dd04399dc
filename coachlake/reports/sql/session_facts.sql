SELECT session_id, type_session, session.status, duration, trainer_id, booking.client_phone,
       price_package, number_sessions,
       round(((price_package * 1000)::BIGINT // nullif(number_sessions, 0)) * 0.001, 2)::DECIMAL(18, 2)
           AS price_per_session
FROM training_session AS session
JOIN schedule_trainer USING (schedule_id)
JOIN training_package USING (package_id)
JOIN schedule_client AS booking USING (slot_id)
