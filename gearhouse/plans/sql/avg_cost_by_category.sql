SELECT category, CAST(sum(cost) // count(cost) AS BIGINT) AS avg_cost FROM dim_products
GROUP BY category ORDER BY avg_cost DESC
