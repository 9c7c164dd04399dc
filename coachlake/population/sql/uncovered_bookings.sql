-- The bookings that the backfill gives a package.
SELECT slot_id, client_phone
FROM schedule_client
ANTI JOIN training_package USING (client_phone)
WHERE client_phone IS NOT NULL
