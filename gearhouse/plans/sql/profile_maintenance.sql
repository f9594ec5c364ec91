SELECT DISTINCT maintenance FROM silver_categories
