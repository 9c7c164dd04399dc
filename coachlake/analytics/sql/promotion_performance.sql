-- uses: sales
SELECT discount_id, discount_type,
       count(payment_id) AS uses,
       count(DISTINCT client_phone) AS payers,
       ifnull(sum(gross_amount), 0)::DECIMAL(28, 2) AS gross_revenue,
       ifnull(sum(discount_amount), 0)::DECIMAL(28, 2) AS total_discounts,
       count(*) FILTER (outside) AS out_of_period_uses,
       ifnull(sum(discount_amount) FILTER (outside), 0)::DECIMAL(28, 2) AS out_of_period_discounts
FROM discount
LEFT JOIN (
    SELECT *, date_payment::DATE < valid_from OR date_payment::DATE > valid_to AS outside FROM sales
) USING (discount_id)
GROUP BY ALL
