SELECT * EXCLUDE (avg_monthly_revenue, customer_segment) FROM (${conform_schema}) WHERE churned
