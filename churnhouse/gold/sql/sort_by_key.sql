FROM (${churn_summary}) ORDER BY customer_segment
