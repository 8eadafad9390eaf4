SELECT row_id, monthlycharges AS raw_monthly_charges, totalcharges AS raw_total_charges, monthly_charges, total_charges
FROM raw_customers JOIN (${typed_export}) USING (row_id)
