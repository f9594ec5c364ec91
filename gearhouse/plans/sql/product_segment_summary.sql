SELECT product_segments, count(product_key) AS total_products, CAST(sum(total_sales) AS BIGINT) AS total_sales
FROM report_products GROUP BY product_segments
