-- Leaves out: ingestion_timestamp
SELECT * EXCLUDE (ingestion_timestamp) FROM (${conform_schema})
