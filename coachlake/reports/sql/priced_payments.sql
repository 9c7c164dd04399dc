-- uses: sales
SELECT payment_id, client_phone, gross_amount, discount_amount, net_amount FROM sales
