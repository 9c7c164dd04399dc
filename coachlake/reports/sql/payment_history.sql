SELECT payment_id, client_phone, date_payment, package_id, status,
       lag(date_payment) OVER history AS prev_payment_date,
       epoch_us(date_payment) - epoch_us(lag(date_payment) OVER history) AS micros_since_prev_payment,
       lag(package_id) OVER history AS prev_package_id
FROM payment
WINDOW history AS (PARTITION BY client_phone ORDER BY date_payment NULLS LAST, payment_id)
ORDER BY client_phone NULLS LAST, date_payment NULLS LAST, payment_id
