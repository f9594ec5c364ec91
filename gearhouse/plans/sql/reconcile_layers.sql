SELECT check_name, expected, actual, expected IS NOT DISTINCT FROM actual AS passed
FROM (
    SELECT 'customers_rows' AS check_name,
           (SELECT count(DISTINCT cst_id) FROM crm_cust_info) AS expected,
           (SELECT count(*) FROM silver_customers) AS actual
    UNION ALL SELECT 'products_rows', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM silver_products)
    UNION ALL SELECT 'sales_rows', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM silver_sales)
    UNION ALL SELECT 'demographics_rows', (SELECT count(*) FROM erp_cust_az12), (SELECT count(*) FROM silver_demographics)
    UNION ALL SELECT 'locations_rows', (SELECT count(*) FROM erp_loc_a101), (SELECT count(*) FROM silver_locations)
    UNION ALL SELECT 'categories_rows', (SELECT count(*) FROM erp_px_cat_g1v2), (SELECT count(*) FROM silver_categories)
    UNION ALL SELECT 'fact_rows', (SELECT count(*) FROM silver_sales), (SELECT count(*) FROM fact_sales)
    UNION ALL SELECT 'product_report_sales',
           (SELECT CAST(sum(sales_amount) AS BIGINT) FROM fact_sales),
           (SELECT CAST(sum(total_sales) AS BIGINT) FROM report_products)
    UNION ALL SELECT 'customer_report_sales',
           (SELECT CAST(sum(sales_amount) AS BIGINT) FROM fact_sales WHERE order_date IS NOT NULL),
           (SELECT CAST(sum(total_sales) AS BIGINT) FROM report_customers)
) figures
