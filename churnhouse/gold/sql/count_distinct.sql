SELECT count(DISTINCT customer_id) AS unique_customers FROM staged_customers
