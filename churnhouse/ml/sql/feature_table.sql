WITH known AS (FROM staged_customers WHERE customer_id IS NOT NULL),
codes AS (
    SELECT contract_type, (row_number() OVER (ORDER BY count(*) DESC, contract_type) - 1)::INTEGER AS contract_code
    FROM known
    WHERE contract_type IS NOT NULL
    GROUP BY contract_type
)
SELECT
    customer_id,
    churned::INTEGER AS label,
    len([held FOR held IN [${addon_names}] IF held = 'Yes'])::INTEGER AS addon_count,
    coalesce((tenure - avg(tenure) OVER ()) / nullif(stddev_pop(tenure) OVER (), 0), 0) AS tenure_z,
    coalesce(
        (monthly_charges - avg(monthly_charges) OVER ()) / nullif(stddev_pop(monthly_charges) OVER (), 0), 0
    ) AS monthly_z,
    contract_code,
    monthly_charges / nullif(avg(monthly_charges) OVER (
        alike ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ), 0) AS peer_price_ratio,
    (rank() OVER (alike ORDER BY monthly_charges) - 1) / nullif(count(*) OVER alike - 1, 0) AS cheaper_peer_share
FROM known LEFT JOIN codes USING (contract_type)
WINDOW alike AS (PARTITION BY internet_service, contract_type, payment_method)
