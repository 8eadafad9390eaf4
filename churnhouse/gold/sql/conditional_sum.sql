SELECT contract_type, churned_monthly AS at_risk_monthly_revenue, churned_lifetime AS lost_lifetime_revenue
FROM (SELECT contract_type, ${group_measures} FROM staged_customers GROUP BY ALL)
