-- uses: valid_sales
SELECT sale_date, country, count(*) AS sales_lines, count(DISTINCT invoice_no) AS orders,
       sum(quantity)::BIGINT AS units, sum(line_revenue) AS revenue
FROM valid_sales
GROUP BY ALL
