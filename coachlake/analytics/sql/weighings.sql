SELECT progress_id, client_phone, date_progress, weight_client
FROM progress
WHERE client_phone IS NOT NULL AND date_progress IS NOT NULL AND weight_client > 0
