WITH attempts AS (
    SELECT *, row_number() OVER (PARTITION BY client_phone, package_id
                                 ORDER BY date_payment, payment_id) AS attempt
    FROM payment
    WHERE client_phone IS NOT NULL AND package_id IS NOT NULL AND date_payment IS NOT NULL
)
SELECT failure.payment_id, failure.client_phone, failure.package_id,
       success.payment_id AS recovery_payment_id,
       epoch_us(success.date_payment) - epoch_us(failure.date_payment) AS micros_to_recovery,
       success.attempt - failure.attempt - 1 AS attempts_between
FROM (FROM attempts WHERE status = 'Failed') AS failure
ASOF LEFT JOIN (FROM attempts WHERE status = 'Completed') AS success
    ON success.client_phone = failure.client_phone AND success.package_id = failure.package_id
   AND success.attempt > failure.attempt
