-- uses: visits, weighings
SELECT session_id, visits.client_phone, start_at, progress_id, date_progress, weight_client
FROM visits
ASOF LEFT JOIN (
    FROM weighings
    QUALIFY progress_id = max(progress_id) OVER (PARTITION BY client_phone, date_progress)
) AS weighing ON weighing.client_phone = visits.client_phone AND date_progress <= start_at
