WITH placed AS (
    SELECT *, 10 * (row_number() OVER (ORDER BY total_charges DESC, customer_id) - 1) // count(*) OVER () + 1 AS decile
    FROM staged_customers
    WHERE customer_id IS NOT NULL
)
SELECT
    decile::INTEGER AS decile,
    count(*) AS customer_count,
    count(*) FILTER (churned) AS churned_count,
    min(total_charges) AS min_total,
    max(total_charges) AS max_total,
    sum(total_charges)::DECIMAL(22, 2) AS lifetime_revenue,
    sum(sum(total_charges)) OVER (ORDER BY decile) / nullif(sum(sum(total_charges)) OVER (), 0) AS cumulative_share
FROM placed
GROUP BY decile
