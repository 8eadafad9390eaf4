WITH gaps AS (
    SELECT
        customer_id, contract_type, monthly_charges,
        ${billed_per_month}::DECIMAL(12, 2) AS avg_monthly_revenue,
        (avg_monthly_revenue - monthly_charges)::DECIMAL(13, 2) AS gap
    FROM staged_customers
    WHERE customer_id IS NOT NULL AND tenure > 0
),
quartiles AS (
    SELECT
        contract_type,
        list(gap ORDER BY gap)[ceil(count(*) / 4)::BIGINT] AS gap_q1,
        list(gap ORDER BY gap)[ceil(3 * count(*) / 4)::BIGINT] AS gap_q3
    FROM gaps
    GROUP BY contract_type
    HAVING count(*) >= 10
)
SELECT gaps.*, gap_q1, gap_q3
FROM gaps JOIN quartiles ON gaps.contract_type IS NOT DISTINCT FROM quartiles.contract_type
WHERE gap < gap_q1 - 3 * (gap_q3 - gap_q1) OR gap > gap_q3 + 3 * (gap_q3 - gap_q1)
