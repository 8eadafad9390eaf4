-- The revenue analysis of the relation `silver`.
SELECT
    contract_type, payment_method, customers AS customer_count, churners AS churned_count,
    churn_rate AS churn_rate_percent, monthly AS total_monthly_revenue, mean_monthly AS avg_revenue_per_customer,
    lifetime AS total_lifetime_revenue, churned_monthly AS at_risk_monthly_revenue,
    churned_lifetime AS lost_lifetime_revenue
FROM (SELECT contract_type, payment_method, ${group_measures} FROM silver GROUP BY ALL)
