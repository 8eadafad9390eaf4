SELECT count(*) AS total_records FROM staged_customers
