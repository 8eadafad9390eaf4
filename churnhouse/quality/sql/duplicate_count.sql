SELECT (SELECT count(*) FROM raw_customers) - count(*) AS duplicate_rows FROM (${clean_customers})
