-- The service model of the relation `silver`.
SELECT
    internet_service, online_security, tech_support, customers AS customer_count, churners AS churned_count,
    churn_rate AS churn_rate_percent, mean_monthly AS avg_monthly_charges, mean_tenure AS avg_tenure_months
FROM (SELECT internet_service, online_security, tech_support, ${group_measures} FROM silver GROUP BY ALL)
WHERE internet_service IS NOT NULL AND customers >= 10
