SELECT
    customer_id, min(snapshot_date) OVER (PARTITION BY customer_id) AS first_seen, snapshot_date AS last_seen, row_id,
    tenure, contract_type, monthly_charges, total_charges, customer_segment, churned
FROM (${cleaned_snapshots})
WHERE customer_id IS NOT NULL
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY customer_id)
