SELECT
    attribute_name, attribute_value,
    count(*) AS customer_count,
    count(*) FILTER (churned) AS churned_count,
    ${churn_rate} AS churn_rate_percent,
    avg(if(churned, 1, 0)) / (SELECT nullif(avg(if(churned, 1, 0)), 0) FROM staged_customers) AS lift,
    sum(if(churned, monthly_charges, 0))::DECIMAL(22, 2) AS at_risk_revenue
FROM (${attribute_cells})
GROUP BY attribute_name, attribute_value
HAVING count(*) >= 10
