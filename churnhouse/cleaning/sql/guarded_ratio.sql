SELECT
    row_id, raw_tenure, raw_monthly_charges, raw_total_charges,
    months.tenure, charges.monthly_charges, charges.total_charges, avg_monthly_revenue
FROM (${coerce_integer}) months
JOIN (${coerce_numeric}) charges USING (row_id)
JOIN (${cleaned_export}) USING (row_id)
