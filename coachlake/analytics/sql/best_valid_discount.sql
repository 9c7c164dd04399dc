SELECT payment_id,
       ifnull(applied.discount_value, 0)::DECIMAL(5, 2) AS applied_pct,
       offer.discount_id AS best_discount_id,
       offer.discount_value AS best_pct,
       (best_pct > applied_pct) IS TRUE AS missed_better
FROM payment
LEFT JOIN discount AS applied USING (discount_id)
LEFT JOIN discount AS offer
    ON offer.discount_value IS NOT NULL
   AND date_payment::DATE >= ifnull(offer.valid_from, '-infinity')
   AND date_payment::DATE <= ifnull(offer.valid_to, 'infinity')
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY best_pct DESC, best_discount_id) = 1
