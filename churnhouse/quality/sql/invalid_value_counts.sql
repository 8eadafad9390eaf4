SELECT
    count(*) FILTER (tenure < 0) AS negative_tenures,
    count(*) FILTER (monthly_charges < 0) AS negative_monthly_charges
FROM (${typed_export}) SEMI JOIN (${clean_customers}) USING (row_id)
