SELECT contract_type, ${churn_rate} AS churn_rate_percent FROM staged_customers GROUP BY ALL
