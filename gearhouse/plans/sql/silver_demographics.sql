SELECT CASE WHEN length(rtrim(cid, ' ')) > 10 THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate BETWEEN DATE '1925-01-01' AND DATE '2025-01-01' THEN bdate END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male'
            ELSE 'unknown' END AS gen
FROM erp_cust_az12
