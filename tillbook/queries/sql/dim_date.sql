-- uses: valid_sales
SELECT strftime(d, '%Y%m%d')::BIGINT AS date_key, d AS date, day(d) AS day, month(d) AS month,
       monthname(d) AS month_name, quarter(d) AS quarter, year(d) AS year,
       dayname(d) AS weekday_name, isodow(d) > 5 AS is_weekend
FROM (
    SELECT unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS d
    FROM valid_sales
)
