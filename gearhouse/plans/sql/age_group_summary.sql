SELECT age_groups, count(customer_key) AS total_customers, CAST(sum(total_sales) AS BIGINT) AS total_sales
FROM report_customers GROUP BY age_groups
