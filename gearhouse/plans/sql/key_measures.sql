SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
UNION ALL
SELECT 'Total quantity', CAST(sum(quantity) AS BIGINT) FROM fact_sales
UNION ALL
SELECT 'Average Price', CAST(sum(price) // count(price) AS BIGINT) FROM fact_sales
UNION ALL
SELECT 'Total Nr. Orders', CAST(count(DISTINCT order_number) AS BIGINT) FROM fact_sales
UNION ALL
SELECT 'Total Nr. Products', CAST(count(product_name) AS BIGINT) FROM dim_products
UNION ALL
SELECT 'Total Nr. Customers', CAST(count(customer_key) AS BIGINT) FROM dim_customers
