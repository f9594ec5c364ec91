SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'unknown'
            WHEN upper(trim(cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN upper(trim(cntry, ' ')) IN ('DE', 'GERMANY') THEN 'Germany'
            ELSE trim(cntry, ' ') END AS cntry
FROM erp_loc_a101
