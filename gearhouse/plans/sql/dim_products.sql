SELECT CAST(row_number() OVER (
           ORDER BY start_date ASC NULLS FIRST, product_id ASC NULLS FIRST, product_number ASC NULLS FIRST,
                    product_name ASC NULLS FIRST, category_id ASC NULLS FIRST, category ASC NULLS FIRST,
                    subcategory ASC NULLS FIRST, maintenance ASC NULLS FIRST, cost ASC NULLS FIRST, line ASC NULLS FIRST
       ) AS BIGINT) AS product_key,
       *
FROM (
    SELECT p.prd_id AS product_id,
           p.prd_key AS product_number,
           p.prd_nm AS product_name,
           p.cat_id AS category_id,
           c.cat AS category,
           c.subcat AS subcategory,
           c.maintenance,
           p.prd_cost AS cost,
           p.prd_line AS line,
           p.prd_start_dt AS start_date
    FROM silver_products p
    LEFT JOIN silver_categories c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.id, ' '))
    WHERE p.prd_end_dt IS NULL
) rows_
