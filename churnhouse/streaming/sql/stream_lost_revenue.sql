SELECT
    customer_id, contract_type, tenure, monthly_charges,
    (12 * monthly_charges)::DECIMAL(12, 2) AS annual_revenue_impact
FROM staged_customers SEMI JOIN (FROM (${typed_export}) WHERE churned) USING (customer_id)
WHERE NOT churned
