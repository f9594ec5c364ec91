SELECT category, count(product_key) AS total_products FROM dim_products
GROUP BY category ORDER BY total_products DESC
