SELECT 'dim_customers' AS relation_name, count(*) AS row_count FROM dim_customers
UNION ALL
SELECT 'dim_products' AS relation_name, count(*) AS row_count FROM dim_products
UNION ALL
SELECT 'fact_sales' AS relation_name, count(*) AS row_count FROM fact_sales
UNION ALL
SELECT 'report_customers' AS relation_name, count(*) AS row_count FROM report_customers
UNION ALL
SELECT 'report_products' AS relation_name, count(*) AS row_count FROM report_products
