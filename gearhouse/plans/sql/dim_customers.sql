SELECT CAST(row_number() OVER (
           ORDER BY customer_id ASC NULLS FIRST, customer_number ASC NULLS FIRST, first_name ASC NULLS FIRST,
                    last_name ASC NULLS FIRST, country ASC NULLS FIRST, marital_status ASC NULLS FIRST,
                    gender ASC NULLS FIRST, birthdate ASC NULLS FIRST, create_date ASC NULLS FIRST
       ) AS BIGINT) AS customer_key,
       *
FROM (
    SELECT c.cst_id AS customer_id,
           c.cst_key AS customer_number,
           c.cst_firstname AS first_name,
           c.cst_lastname AS last_name,
           l.cntry AS country,
           c.cst_marital_status AS marital_status,
           CASE WHEN c.cst_gndr <> 'unknown' THEN c.cst_gndr ELSE coalesce(d.gen, 'unknown') END AS gender,
           d.bdate AS birthdate,
           c.cst_create_date AS create_date
    FROM silver_customers c
    LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cid, ' '))
    LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.cid, ' '))
) rows_
