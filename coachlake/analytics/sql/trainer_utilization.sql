-- Time is cut at every start and finish, and a piece counts if any slot is open during it.
WITH slots AS (
    SELECT *, date_trunc('month', day)::DATE AS month,
           ((schedule_id IN (SELECT schedule_id FROM schedule_client WHERE status = 'Confirmed'))
               IS TRUE)::INTEGER AS booked
    FROM schedule_trainer
    WHERE finish_at > start_at
), pieces AS (
    SELECT *, sum(step) OVER sweep AS open_slots, sum(step * booked) OVER sweep AS open_booked,
           epoch_us(lead(instant) OVER sweep) - epoch_us(instant) AS micros
    FROM (
        SELECT trainer_id, month, schedule_id, booked, start_at AS instant, 1 AS step FROM slots
        UNION ALL SELECT trainer_id, month, schedule_id, booked, finish_at, -1 FROM slots
    )
    WINDOW sweep AS (PARTITION BY trainer_id, month ORDER BY instant, schedule_id)
)
SELECT trainer_id, month,
       count(*) FILTER (step = 1) AS slots,
       count(*) FILTER (step * booked = 1) AS booked_slots,
       sum(micros) FILTER (open_slots > 0) / 60000000 AS offered_minutes,
       ifnull(sum(micros) FILTER (open_booked > 0), 0) / 60000000 AS booked_minutes,
       booked_minutes / offered_minutes AS utilization
FROM pieces
GROUP BY trainer_id, month
