WITH ${numbered_snapshots},
active AS (
    SELECT *, min(snapshot_date) OVER (PARTITION BY customer_id) AS cohort_date FROM listed WHERE churned IS NOT TRUE
),
periods AS (
    SELECT cohort_date, cohort_size, first_n, unnest(generate_series(first_n, (SELECT max(n) FROM calendar))) AS n
    FROM (SELECT cohort_date, min(n) AS first_n, count(DISTINCT customer_id) AS cohort_size FROM active GROUP BY ALL)
)
SELECT
    cohort_date, calendar.snapshot_date, (n - first_n)::INTEGER AS period_no, cohort_size,
    count(customer_id) AS active_customers,
    coalesce(sum(monthly_charges), 0)::DECIMAL(22, 2) AS active_revenue,
    ((20000 * active_customers + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2) AS retention_percent
FROM periods JOIN calendar USING (n) LEFT JOIN active USING (cohort_date, n)
GROUP BY cohort_date, calendar.snapshot_date, period_no, cohort_size
