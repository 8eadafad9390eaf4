SELECT
    contract_type, payment_method, internet_service,
    count(*) AS customer_count, count(*) FILTER (churned) AS churned_count
FROM staged_customers
GROUP BY ALL
