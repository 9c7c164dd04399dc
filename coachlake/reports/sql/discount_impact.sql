-- uses: sales
SELECT sum(gross_amount)::DECIMAL(28, 2) AS gross_revenue,
       sum(discount_amount)::DECIMAL(28, 2) AS total_discounts,
       sum(net_amount)::DECIMAL(28, 2) AS net_revenue,
       if(gross_revenue = 0, 0,
          round(((total_discounts * 10000000)::HUGEINT // (gross_revenue * 100)::HUGEINT)::BIGINT
                * 0.001, 2))::DECIMAL(18, 2) AS discount_share_pct
FROM sales
