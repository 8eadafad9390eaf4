SELECT
    contract_type, payment_method, source_file,
    count(*) AS raw_rows,
    count(*) FILTER (kept) AS kept_rows,
    sum(if(kept, monthly_charges, 0))::DECIMAL(22, 2) AS kept_monthly_revenue,
    sum(if(kept, 0, monthly_charges))::DECIMAL(22, 2) AS dropped_monthly_revenue
FROM (SELECT *, row_id = min(row_id) OVER (PARTITION BY customer_id) AS kept FROM (${cleaned_export}))
GROUP BY ALL
