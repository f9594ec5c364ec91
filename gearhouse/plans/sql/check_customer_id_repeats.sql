SELECT customer_id, count(*) AS duplicate_count FROM dim_customers
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
