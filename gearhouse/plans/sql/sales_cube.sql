SELECT CASE WHEN grouping(order_month) = 0 THEN 'month' WHEN grouping(order_year) = 0 THEN 'year' ELSE 'all' END AS time_level,
       CASE WHEN grouping(order_month) = 0 THEN order_month WHEN grouping(order_year) = 0 THEN order_year END AS period,
       CASE WHEN grouping(subcategory) = 0 THEN 'subcategory' WHEN grouping(category) = 0 THEN 'category' ELSE 'all' END AS product_level,
       category, subcategory,
       CASE WHEN grouping(country) = 0 THEN 'country' ELSE 'all' END AS country_level,
       country,
       count(*) AS lines,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(DISTINCT order_number) AS total_orders,
       count(DISTINCT customer_key) AS total_customers
FROM (
    SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS order_month,
           CAST(date_trunc('year', f.order_date) AS DATE) AS order_year,
           p.category, p.subcategory, c.country,
           f.sales_amount, f.quantity, f.order_number, f.customer_key
    FROM fact_sales f
    LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
    LEFT JOIN dim_products p ON f.product_key = p.product_key
) lines
GROUP BY GROUPING SETS ((order_month), (order_year), ()),
         GROUPING SETS ((category, subcategory), (category), ()),
         GROUPING SETS ((country), ())
