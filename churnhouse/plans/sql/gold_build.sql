WITH model_rows AS (
    SELECT 'churn_summary' AS model_name, total_customers AS customers, churned_customers AS churners, false AS null_key
    FROM (${churn_summary})
    UNION ALL
    SELECT 'revenue_analysis', customer_count, churned_count, contract_type IS NULL OR payment_method IS NULL
    FROM (${revenue_analysis})
    UNION ALL
    SELECT 'service_churn_correlation', customer_count, churned_count, online_security IS NULL OR tech_support IS NULL
    FROM (${service_churn_correlation})
    UNION ALL
    SELECT 'executive_summary', total_customers, total_churned, false FROM (${executive_summary})
)
SELECT
    model_name,
    if(model_name = 'executive_summary', 'view', 'table') AS model_kind,
    count(customers) AS row_count,
    coalesce(sum(customers), 0)::BIGINT AS customer_count,
    coalesce(sum(churners), 0)::BIGINT AS churned_count,
    count(*) FILTER (null_key) AS null_key_rows
FROM unnest(['churn_summary', 'revenue_analysis', 'service_churn_correlation', 'executive_summary']) models(model_name)
LEFT JOIN model_rows USING (model_name)
GROUP BY model_name
