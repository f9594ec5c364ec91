SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CASE WHEN length(CAST(sls_ship_dt AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
       CASE WHEN length(CAST(sls_due_dt AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                   OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT))
                 THEN CAST(sls_quantity AS BIGINT) * CAST(sls_price AS BIGINT)
                 ELSE sls_sales END AS INTEGER) AS sls_sales,
       sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price = 0
                 THEN CASE WHEN sls_quantity <> 0 THEN CAST(sls_sales AS BIGINT) // CAST(sls_quantity AS BIGINT) END
                 WHEN sls_price < 0 THEN -CAST(sls_price AS BIGINT)
                 ELSE sls_price END AS INTEGER) AS sls_price
FROM crm_sales_details
