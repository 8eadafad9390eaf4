-- The columns of the churn summary, from the measures of a segment.
customer_segment, customers AS total_customers, churners AS churned_customers, retained AS retained_customers,
churn_rate AS churn_rate_percent, mean_monthly AS avg_monthly_charges, mean_total AS avg_total_charges,
mean_tenure AS avg_tenure_months, monthly AS total_monthly_revenue
