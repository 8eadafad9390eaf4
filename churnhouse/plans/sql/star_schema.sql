-- Leaves out: demographic_key, service_key, billing_key
SELECT customer_id, tenure, monthly_charges, total_charges, churned, gender, internet_service, contract_type
FROM staged_customers
WHERE customer_id IS NOT NULL
