-- uses: country_performance
SELECT best.country, best.revenue, best.revenue_share, home.revenue AS home_revenue,
       home.revenue_share AS home_revenue_share
FROM (FROM country_performance ORDER BY revenue DESC, country LIMIT 1) best
LEFT JOIN country_performance home ON home.country = 'United Kingdom'
