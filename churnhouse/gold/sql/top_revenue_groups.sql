SELECT rank_no, contract_type, payment_method, customer_count, total_monthly_revenue, churn_rate_percent
FROM (${ranked_revenue_groups})
WHERE rank_no <= 10
