SELECT min(birthdate) AS oldest_birthdate, max(birthdate) AS youngest_birthdate FROM dim_customers
