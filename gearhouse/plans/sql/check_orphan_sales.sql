SELECT f.*,
       f.customer_key IS NULL OR f.customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL) AS missing_customer,
       f.product_key IS NULL OR f.product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL) AS missing_product
FROM fact_sales f
WHERE f.customer_key IS NULL OR f.product_key IS NULL
   OR f.customer_key NOT IN (SELECT customer_key FROM dim_customers WHERE customer_key IS NOT NULL)
   OR f.product_key NOT IN (SELECT product_key FROM dim_products WHERE product_key IS NOT NULL)
