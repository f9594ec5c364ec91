SELECT DISTINCT gen FROM silver_demographics
