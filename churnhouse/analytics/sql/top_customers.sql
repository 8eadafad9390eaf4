SELECT
    contract_type, payment_method,
    row_number() OVER (peers ORDER BY monthly_charges DESC, total_charges DESC, customer_id)::INTEGER AS rank_no,
    customer_id, tenure, monthly_charges, total_charges,
    monthly_charges / nullif(sum(monthly_charges) OVER peers, 0) AS revenue_share
FROM staged_customers
WHERE NOT churned AND customer_id IS NOT NULL
WINDOW peers AS (PARTITION BY contract_type, payment_method)
QUALIFY rank_no <= 10
