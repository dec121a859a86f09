-- uses: valid_sales
SELECT row_number() OVER (ORDER BY country) AS location_key, country
FROM (SELECT DISTINCT country FROM valid_sales)
