SELECT
    * EXCLUDE (churned, ingestion_timestamp),
    try_cast(if(tenure > 0, ${billed_per_month}, monthly_charges) AS DECIMAL(10, 2)) AS avg_monthly_revenue,
    ${segment_of_tenure} AS customer_segment,
    churned,
    timezone('UTC', ingestion_timestamp) AS ingestion_timestamp
FROM staged_customers
