-- Every row of the raw export, cleaned.
WITH raw AS (FROM raw_customers) FROM (${cleaned_rows})
