SELECT nullif(sls_due_dt, 0) AS sls_due_dt
FROM crm_sales_details
WHERE sls_due_dt NOT BETWEEN 19000101 AND 20500101
