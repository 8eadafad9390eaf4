SELECT row_id, raw_customers.tenure AS raw_tenure, typed.tenure
FROM raw_customers JOIN (${typed_export}) typed USING (row_id)
