-- uses: allowed_deletes
SELECT schedule_client.*
FROM schedule_client
ANTI JOIN allowed_deletes ON parent = 'schedule_trainer' AND parent_key = schedule_id::VARCHAR
