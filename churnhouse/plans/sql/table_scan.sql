SELECT count(*) AS records, count(DISTINCT customer_id) AS customers, count(*) FILTER (churned) AS churners
FROM staged_customers
