-- The sessions that get a chance of cancellation, with their outcome where it is known by now.
SELECT session_id,
       CASE WHEN day < DATE '2026-01-01' AND session.status IN ('Cancelled', 'Completed')
            THEN session.status = 'Cancelled' END AS cancelled
FROM training_session AS session
JOIN schedule_trainer USING (schedule_id)
JOIN schedule_client USING (slot_id)
WHERE client_phone IS NOT NULL AND day >= DATE '2025-10-01'
