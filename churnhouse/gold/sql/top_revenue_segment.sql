SELECT
    contract_type AS top_contract_type, payment_method AS top_payment_method,
    total_monthly_revenue AS top_monthly_revenue
FROM (${top_revenue_groups})
WHERE rank_no = 1
