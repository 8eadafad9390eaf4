-- Every row of the relation `raw`, cleaned, repeated ids included.
SELECT
    * EXCLUDE (read_tenure, read_monthly, read_total)
    REPLACE (greatest(tenure, 0) AS tenure, greatest(monthly_charges, 0)::DECIMAL(10, 2) AS monthly_charges),
    try_cast(if(tenure > 0, ${billed_per_month}, monthly_charges) AS DECIMAL(10, 2)) AS avg_monthly_revenue,
    ${segment_of_tenure} AS customer_segment
FROM (${typed_rows})
