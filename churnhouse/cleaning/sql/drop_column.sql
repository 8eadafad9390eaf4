SELECT raw_customers.* EXCLUDE (churn), churned FROM raw_customers JOIN (${typed_export}) USING (row_id)
