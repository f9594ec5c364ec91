SELECT a.order_year,
       count(*) AS active_customers,
       count(b.customer_key) AS retained_customers,
       CAST(round(CAST(count(b.customer_key) / count(*) AS DECIMAL(18, 6)), 4) AS DOUBLE) AS retention_rate
FROM (
    SELECT DISTINCT customer_key, CAST(year(order_date) AS INTEGER) AS order_year
    FROM fact_sales
    WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
) a
LEFT JOIN (
    SELECT DISTINCT customer_key, CAST(year(order_date) AS INTEGER) AS order_year
    FROM fact_sales
    WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
) b ON a.customer_key = b.customer_key AND b.order_year = a.order_year + 1
GROUP BY a.order_year
