SELECT customer_segment AS priority_segment, churn_rate_percent AS priority_churn_rate
FROM (${churn_summary})
ORDER BY churn_rate_percent DESC, customer_segment
LIMIT 1
