SELECT
    customer_id, customer_segment, contract_type, payment_method, tenure, monthly_charges, total_charges,
    ingestion_timestamp
FROM (${conform_schema})
WHERE customer_segment = 'New' AND churned AND customer_id IS NOT NULL
