-- Every row of the raw export with typed values.
WITH raw AS (FROM raw_customers) FROM (${typed_rows})
