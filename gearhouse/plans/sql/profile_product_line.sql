SELECT DISTINCT prd_line FROM silver_products
