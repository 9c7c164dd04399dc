-- uses: checked_writes
-- The stored row counts as a first edit that sets every column.
WITH edits AS (
    SELECT payment_id, 0 AS turn, client_phone, package_id, discount_id,
           to_json(payment)::VARCHAR AS fields
    FROM payment
    UNION ALL
    SELECT payment_id, turn, client_phone, package_id, discount_id, fields
    FROM checked_writes
    SEMI JOIN payment USING (payment_id)
    WHERE verb = 'update' AND table_name = 'payment' AND fault IS NULL
)
SELECT payment_id,
       arg_max(client_phone, turn) FILTER (client_phone IS NOT NULL) AS client_phone,
       arg_max(package_id, turn) FILTER (package_id IS NOT NULL) AS package_id,
       arg_max(discount_id, turn) FILTER (discount_id IS NOT NULL) AS discount_id,
       (arg_max(fields, turn) FILTER (json_exists(fields, 'date_payment')) ->> 'date_payment')
           ::TIMESTAMP AS date_payment,
       arg_max(fields, turn) FILTER (json_exists(fields, 'method')) ->> 'method' AS method,
       arg_max(fields, turn) FILTER (json_exists(fields, 'status')) ->> 'status' AS status,
       count(*) FILTER (turn > 0) AS applied_requests
FROM edits
GROUP BY payment_id
