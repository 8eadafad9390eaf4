-- The executive summary of the relation `silver`.
SELECT
    customers AS total_customers, churners AS total_churned, churn_rate AS overall_churn_rate,
    monthly AS total_monthly_revenue, churned_monthly AS at_risk_revenue, mean_monthly AS avg_revenue_per_customer,
    mean_tenure AS avg_customer_tenure
FROM (SELECT ${group_measures} FROM silver)
