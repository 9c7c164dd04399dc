-- Completed sessions with a client and a day.
SELECT session_id, client_phone, day, start_at, type_session
FROM training_session AS session
JOIN schedule_trainer USING (schedule_id)
JOIN schedule_client USING (slot_id)
WHERE session.status = 'Completed' AND client_phone IS NOT NULL
