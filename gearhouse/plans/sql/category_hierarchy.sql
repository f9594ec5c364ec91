SELECT DISTINCT category, subcategory FROM dim_products
ORDER BY category ASC NULLS FIRST, subcategory ASC NULLS FIRST
