SELECT sales_line_id, product_key, quantity, unit_price,
       quantile_disc(unit_price, 0.5) OVER (PARTITION BY product_key) AS usual_price
FROM stored_fact
WHERE product_key IS NOT NULL AND unit_price > 0
QUALIFY greatest(unit_price, usual_price) >= 5 * least(unit_price, usual_price)::DECIMAL(38, 4)
