-- uses: requests
SELECT table_name, row_key, count(*) AS row_count, count(*) FILTER (is_stored) AS stored_rows
FROM (
    SELECT 'client_profile' AS table_name, phone AS row_key, true AS is_stored FROM client_profile
    UNION ALL SELECT 'review', client_phone, true FROM review
    UNION ALL SELECT table_name, client_phone, false FROM requests
    WHERE verb = 'insert' AND table_name IN ('client_profile', 'review')
)
GROUP BY ALL
HAVING row_key IS NULL OR count(*) > 1
