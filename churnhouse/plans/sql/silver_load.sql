-- Leaves out: ingestion_timestamp
SELECT * EXCLUDE (row_id, source_file, churned), churned FROM (${clean_customers})
