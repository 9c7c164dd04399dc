-- A peak is always reached as some session starts.
WITH runs AS (
    SELECT session_id, location, date_trunc('month', day)::DATE AS month, start_at, finish_at
    FROM training_session
    JOIN schedule_trainer USING (schedule_id)
    WHERE status IN ('Planned', 'Completed') AND location IS NOT NULL AND finish_at > start_at
)
SELECT location, month, count(*) AS sessions, max(running) AS peak_sessions,
       first(start_at ORDER BY running DESC, start_at) AS peak_at
FROM (
    SELECT location, month, run.session_id, run.start_at, count(*) AS running
    FROM runs AS run
    JOIN runs AS other USING (location, month)
    WHERE other.start_at <= run.start_at AND run.start_at < other.finish_at
    GROUP BY ALL
)
GROUP BY location, month
