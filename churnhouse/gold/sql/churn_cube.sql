SELECT
    grouping(customer_segment, contract_type, payment_method, internet_service)::INTEGER AS rollup_mask,
    customer_segment, contract_type, payment_method, internet_service,
    count(*) AS customer_count,
    count(*) FILTER (churned) AS churned_count,
    ${churn_rate} AS churn_rate_percent,
    sum(monthly_charges)::DECIMAL(22, 2) AS total_monthly_revenue,
    sum(if(churned, monthly_charges, 0))::DECIMAL(22, 2) AS at_risk_revenue
FROM (${conform_schema})
GROUP BY CUBE (customer_segment, contract_type, payment_method, internet_service)
HAVING count(*) > 0
