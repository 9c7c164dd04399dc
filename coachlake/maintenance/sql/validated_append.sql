-- uses: checked_writes, largest_keys
SELECT request_id, batch_id, table_name, outcome,
       CASE WHEN outcome = 'appended'
            THEN largest + row_number() OVER (PARTITION BY table_name, outcome ORDER BY turn)
       END AS new_id
FROM (
    SELECT *, coalesce(fault, if(count(fault) OVER (PARTITION BY table_name, batch_id) > 0,
                                 'batch_rejected', 'appended')) AS outcome
    FROM checked_writes
    JOIN largest_keys USING (table_name)
    WHERE verb = 'insert' AND table_name NOT IN ('news', 'discount')
)
