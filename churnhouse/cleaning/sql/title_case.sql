SELECT row_id, raw_customers.gender AS raw_gender, typed.gender
FROM raw_customers JOIN (${typed_export}) typed USING (row_id)
