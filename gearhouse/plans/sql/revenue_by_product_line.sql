SELECT p.line,
       CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity
FROM fact_sales f
LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY p.line
