SELECT moment, contract_type, payment_method, customer_count, churned_count, total_monthly_revenue
FROM (
    SELECT 'stopped' AS moment, * FROM (${revenue_analysis})
    UNION ALL
    SELECT 'finished', * FROM (WITH silver AS (${silver_load}) ${revenue_of_silver})
)
