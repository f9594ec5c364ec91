SELECT sales.product_key,
       p.product_name, p.category, p.subcategory,
       CASE WHEN sales.revenue > 50000 THEN 'High-Performer'
            WHEN sales.revenue >= 10000 AND sales.revenue <= 49000 THEN 'Mid-Performer'
            ELSE 'Low-Performer' END AS product_segments,
       sales.orders AS total_orders,
       sales.revenue AS total_sales,
       -- Every line costs the unit cost once, whatever its quantity.
       sales.revenue - (sales.lines * p.cost)::BIGINT AS total_profit,
       sales.units AS total_quantity,
       sales.customers AS total_customers,
       round(sales.unit_price::DECIMAL(18, 6), 1)::DOUBLE AS avg_selling_price,
       sales.last_day AS last_order_date,
       sales.months AS product_lifespan,
       CAST(date_diff('month', sales.last_day, DATE '2025-01-01') AS INTEGER) AS recency,
       if(sales.orders = 0, 0, sales.revenue // nullif(sales.orders, 0)) AS avg_order_revenue,
       if(sales.months = 0, sales.revenue, sales.revenue // nullif(sales.months, 0)) AS avg_monthly_revenue
FROM (
    SELECT product_key,
           count(*) AS lines,
           count(DISTINCT order_number) AS orders,
           count(DISTINCT customer_key) AS customers,
           sum(sales_amount)::BIGINT AS revenue,
           sum(quantity)::BIGINT AS units,
           avg(sales_amount::DOUBLE / nullif(quantity, 0)) AS unit_price,
           max(order_date) AS last_day,
           date_diff('month', min(order_date), max(order_date))::INTEGER AS months
    FROM fact_sales
    GROUP BY ALL
) AS sales
LEFT JOIN dim_products AS p USING (product_key)
