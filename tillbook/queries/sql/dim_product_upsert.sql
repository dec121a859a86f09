-- uses: new_sales
WITH sold AS (
    SELECT stock_code,
           last(description ORDER BY invoice_timestamp, source_sheet, source_row_number) AS name,
           min(sale_date) AS since, max(sale_date) AS until
    FROM new_sales
    GROUP BY stock_code
)
SELECT product_key, stock_code,
       if(until >= p.last_sale_date, name, p.product_description) AS product_description,
       least(p.first_sale_date, since) AS first_sale_date,
       greatest(p.last_sale_date, until) AS last_sale_date,
       if(since < p.first_sale_date OR until > p.last_sale_date
              OR (until = p.last_sale_date AND name != p.product_description),
          'UPDATED', 'KEPT') AS action
FROM stored_products p
LEFT JOIN sold USING (stock_code)
UNION ALL
SELECT (SELECT coalesce(max(product_key), 0) FROM stored_products)
           + row_number() OVER (ORDER BY stock_code),
       *, 'INSERTED'
FROM sold
ANTI JOIN stored_products USING (stock_code)
