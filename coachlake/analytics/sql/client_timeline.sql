SELECT client_phone,
       row_number() OVER (PARTITION BY client_phone ORDER BY event_at NULLS LAST, kind, record_id)
           AS event_no,
       kind, record_id, event_at
FROM (
    SELECT client_phone, 'booking' AS kind, slot_id AS record_id, start_at AS event_at
    FROM schedule_client LEFT JOIN schedule_trainer USING (schedule_id)
    UNION ALL
    SELECT client_phone, 'session', session_id, start_at
    FROM training_session
    LEFT JOIN schedule_trainer USING (schedule_id)
    JOIN schedule_client USING (slot_id)
    UNION ALL SELECT client_phone, 'payment', payment_id, date_payment FROM payment
    UNION ALL SELECT client_phone, 'progress', progress_id, date_progress FROM progress
    UNION ALL SELECT client_phone, 'review', NULL, created_at FROM review
)
WHERE client_phone IN (SELECT phone FROM client_profile)
