WITH open_slots AS (
    SELECT trainer_id, start_at, min(schedule_id) AS schedule_id
    FROM schedule_trainer
    ANTI JOIN (FROM schedule_client WHERE status IN ('Pending', 'Confirmed')) USING (schedule_id)
    WHERE is_available AND finish_at > start_at
    GROUP BY ALL
)
SELECT slot_id, client_phone, slot.trainer_id,
       offer.schedule_id AS offered_schedule_id, offer.start_at AS offered_start_at
FROM schedule_client
JOIN schedule_trainer AS slot USING (schedule_id)
ASOF LEFT JOIN open_slots AS offer
    ON offer.trainer_id = slot.trainer_id AND offer.start_at > slot.start_at
WHERE status = 'Cancelled'
