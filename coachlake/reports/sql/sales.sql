-- Completed payments of an existing package, with their three separately rounded amounts.
SELECT payment.*, valid_from, valid_to,
       price_package::DECIMAL(18, 2) AS gross_amount,
       round(price_package * ifnull(discount_value, 0) * 0.01, 2)::DECIMAL(18, 2) AS discount_amount,
       round(price_package * (100 - ifnull(discount_value, 0)) * 0.01, 2)::DECIMAL(18, 2) AS net_amount
FROM payment
JOIN (SELECT package_id, price_package::DECIMAL(24, 2) AS price_package FROM training_package)
    USING (package_id)
LEFT JOIN discount USING (discount_id)
WHERE status = 'Completed'
