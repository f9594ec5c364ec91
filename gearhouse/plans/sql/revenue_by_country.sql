SELECT c.country,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue,
       count(DISTINCT f.order_number) AS total_orders,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.country
