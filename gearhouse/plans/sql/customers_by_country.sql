SELECT country, count(customer_key) AS total_customers FROM dim_customers
GROUP BY country ORDER BY total_customers DESC
