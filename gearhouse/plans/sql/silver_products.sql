SELECT prd_id,
       replace(substr(prd_key, 1, 5), '-', '_') AS cat_id,
       substr(prd_key, 7) AS prd_key,
       trim(prd_nm, ' ') AS prd_nm,
       CAST(coalesce(prd_cost, 0) AS INTEGER) AS prd_cost,
       CASE upper(trim(prd_line, ' '))
           WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other sales' WHEN 'T' THEN 'Touring'
           ELSE 'unknown' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(CAST(prd_start_dt AS DATE)) OVER (
           PARTITION BY upper(rtrim(prd_key, ' '))
           ORDER BY CAST(prd_start_dt AS DATE) ASC NULLS FIRST, prd_id ASC NULLS FIRST
       ) - INTERVAL 1 DAY AS DATE) AS prd_end_dt
FROM crm_prd_info
