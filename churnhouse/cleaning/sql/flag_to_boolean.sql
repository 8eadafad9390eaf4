SELECT row_id, seniorcitizen AS raw_senior_citizen, senior_citizen
FROM raw_customers JOIN (${typed_export}) USING (row_id)
