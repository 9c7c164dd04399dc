WITH slots AS (FROM schedule_trainer WHERE finish_at > start_at)
SELECT slot.schedule_id, trainer_id, slot.start_at, slot.finish_at, count(*) AS overlapping_slots
FROM slots AS slot
JOIN slots AS other USING (trainer_id)
WHERE slot.schedule_id <> other.schedule_id
  AND slot.start_at < other.finish_at AND other.start_at < slot.finish_at
GROUP BY ALL
