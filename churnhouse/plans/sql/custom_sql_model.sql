SELECT
    customer_segment, contract_type, customers AS customer_count, churn_rate AS contract_churn_percent,
    churned_monthly AS at_risk_revenue, churn_rate_percent AS segment_churn_percent
FROM (SELECT customer_segment, contract_type, ${group_measures} FROM (${conform_schema}) GROUP BY ALL)
JOIN (${churn_summary}) USING (customer_segment)
