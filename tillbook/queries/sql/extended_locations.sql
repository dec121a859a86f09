-- uses: new_sales
FROM stored_locations
UNION ALL
SELECT (SELECT coalesce(max(location_key), 0) FROM stored_locations)
           + row_number() OVER (ORDER BY country),
       country
FROM (SELECT country FROM new_sales EXCEPT SELECT country FROM stored_locations)
