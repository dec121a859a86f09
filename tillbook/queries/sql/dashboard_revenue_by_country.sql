-- uses: sliced_sales
SELECT slicer_id, country, sum(revenue) AS total_revenue,
       total_revenue / nullif(sum(total_revenue) OVER (PARTITION BY slicer_id), 0) AS revenue_share
FROM sliced_sales
WHERE country IS NOT NULL
GROUP BY slicer_id, country
