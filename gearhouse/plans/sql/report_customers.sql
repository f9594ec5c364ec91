SELECT sales.customer_key,
       c.customer_number,
       concat(c.first_name, ' ', c.last_name) AS customer_name,
       CAST(2025 - year(c.birthdate) AS INTEGER) AS age,
       CASE WHEN year(c.birthdate) > 2005 THEN 'under 20'
            WHEN year(c.birthdate) > 1995 THEN '20-29'
            WHEN year(c.birthdate) > 1985 THEN '30-39'
            WHEN year(c.birthdate) > 1975 THEN '40-49'
            ELSE 'above 50' END AS age_groups,
       CASE WHEN sales.months < 12 OR sales.revenue IS NULL THEN 'New'
            WHEN sales.revenue > 5000 THEN 'VIP'
            ELSE 'Regular' END AS customer_segments,
       CAST(date_diff('month', sales.last_day, DATE '2025-01-01') AS INTEGER) AS recency,
       sales.orders AS total_orders,
       sales.revenue AS total_sales,
       sales.units AS total_quantity,
       sales.products AS total_products,
       sales.last_day AS last_order_date,
       sales.months AS lifespan,
       if(sales.orders = 0, 0, sales.revenue // nullif(sales.orders, 0)) AS avg_order_value,
       sales.revenue // greatest(sales.months, 1) AS avg_monthly_spend
FROM (
    SELECT customer_key,
           count(order_number) AS orders,
           count(product_key) AS products,
           sum(sales_amount)::BIGINT AS revenue,
           sum(quantity)::BIGINT AS units,
           max(order_date) AS last_day,
           date_diff('month', min(order_date), max(order_date))::INTEGER AS months
    FROM fact_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
) AS sales
LEFT JOIN dim_customers AS c USING (customer_key)
