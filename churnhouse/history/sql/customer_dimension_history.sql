WITH ${numbered_snapshots},
runs AS (
    SELECT
        customer_id, contract_type, payment_method, internet_service, monthly_charges, churned, island,
        min(snapshot_date) AS valid_from, max(n) + 1 AS after_last
    FROM (
        SELECT *, n - row_number() OVER (
            PARTITION BY customer_id, contract_type, payment_method, internet_service, monthly_charges, churned
            ORDER BY n
        ) AS island
        FROM listed
    )
    GROUP BY ALL
)
SELECT
    customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY valid_from)::INTEGER AS version_no,
    valid_from, snapshot_date AS valid_to, snapshot_date IS NULL AS is_current,
    contract_type, payment_method, internet_service, monthly_charges, churned
FROM runs LEFT JOIN calendar ON n = after_last
