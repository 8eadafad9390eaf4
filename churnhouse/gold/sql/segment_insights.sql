WITH overall AS (${executive_summary})
SELECT
    customer_segment, total_customers AS segment_customers, churn_rate_percent, avg_tenure_months, avg_monthly_charges,
    (SELECT total_customers FROM overall) AS overall_customers,
    (SELECT overall_churn_rate FROM overall) AS overall_churn_rate,
    (SELECT total_monthly_revenue FROM overall) AS overall_monthly_revenue,
    (SELECT at_risk_revenue FROM overall) AS at_risk_revenue
FROM (${churn_summary})
