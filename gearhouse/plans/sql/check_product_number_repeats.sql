SELECT upper(rtrim(product_number, ' ')) AS product_number, count(*) AS duplicate_count FROM dim_products
WHERE product_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1
