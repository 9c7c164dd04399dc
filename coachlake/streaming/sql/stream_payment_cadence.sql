-- uses: payment_history
SELECT client_phone, count(*) OVER (PARTITION BY client_phone) AS payments,
       payment_id AS last_payment_id, date_payment AS last_payment_at, status AS last_status,
       prev_payment_date AS prev_payment_at, micros_since_prev_payment
FROM payment_history
WHERE client_phone IS NOT NULL AND date_payment IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY client_phone ORDER BY date_payment DESC, payment_id DESC) = 1
