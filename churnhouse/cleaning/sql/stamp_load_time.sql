-- Leaves out: ingestion_timestamp
SELECT customer_id FROM (${clean_customers})
