SELECT CAST(year(f.order_date) AS INTEGER) AS order_year,
       p.category,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT f.customer_key) AS total_customers
FROM fact_sales f
LEFT JOIN dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL
GROUP BY 1, 2
