SELECT product_name, total_revenue,
       CAST(row_number() OVER (ORDER BY total_revenue ASC NULLS FIRST, product_name ASC NULLS FIRST) AS INTEGER) AS rank_products
FROM (
    SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
    FROM fact_sales f
    LEFT JOIN dim_products p ON f.product_key = p.product_key
    GROUP BY p.product_name
) by_name
QUALIFY rank_products <= 5
