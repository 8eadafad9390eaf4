SELECT row_id, churn AS raw_churned, churned FROM raw_customers JOIN (${typed_export}) USING (row_id)
