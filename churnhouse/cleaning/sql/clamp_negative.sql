SELECT
    row_id, raw_customers.tenure AS raw_tenure, monthlycharges AS raw_monthly_charges, cleaned.tenure, monthly_charges
FROM raw_customers JOIN (${cleaned_export}) cleaned USING (row_id)
