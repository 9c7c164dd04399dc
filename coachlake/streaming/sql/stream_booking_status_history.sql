-- uses: checked_writes
WITH updates AS (
    SELECT slot_id, turn, fields ->> 'status' AS status, issued_at
    FROM checked_writes
    SEMI JOIN schedule_client USING (slot_id)
    WHERE verb = 'update' AND table_name = 'schedule_client' AND fault IS NULL
      AND json_exists(fields, 'status')
), changes AS (
    FROM (
        FROM updates
        UNION ALL
        SELECT slot_id, 0, status, NULL FROM schedule_client SEMI JOIN updates USING (slot_id)
    )
    QUALIFY turn = 0 OR status IS DISTINCT FROM lag(status) OVER (PARTITION BY slot_id ORDER BY turn)
)
SELECT slot_id, (row_number() OVER history - 1)::INTEGER AS version, status,
       issued_at AS valid_from, lead(issued_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY slot_id ORDER BY turn)
