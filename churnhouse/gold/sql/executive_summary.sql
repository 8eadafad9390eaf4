-- Leaves out: report_timestamp
WITH silver AS (FROM staged_customers) ${headlines_of_silver}
