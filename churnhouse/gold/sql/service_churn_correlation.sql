WITH silver AS (FROM staged_customers) ${bundles_of_silver}
