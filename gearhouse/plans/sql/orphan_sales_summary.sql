SELECT customer_key IS NULL AS missing_customer,
       product_key IS NULL AS missing_product,
       count(*) AS lines,
       CAST(sum(sales_amount) AS BIGINT) AS total_sales
FROM fact_sales
GROUP BY 1, 2
