WITH ${numbered_snapshots},
figures AS (
    SELECT snapshot_date, coalesce(customers, 0) AS customer_count, rate AS churn_rate_percent, last_landed_at
    FROM (SELECT snapshot_date, timezone('UTC', max(landed_at)) AS last_landed_at FROM bronze_history GROUP BY ALL)
    LEFT JOIN (SELECT snapshot_date, count(*) AS customers, ${churn_rate} AS rate FROM listed GROUP BY ALL)
        USING (snapshot_date)
)
SELECT
    snapshot_date, customer_count, churn_rate_percent,
    customer_count - lag(customer_count) OVER w AS customer_change,
    (churn_rate_percent - lag(churn_rate_percent) OVER w)::DECIMAL(5, 2) AS rate_change,
    coalesce(abs(customer_change) > 0.1 * lag(customer_count) OVER w, false) AS volume_alert,
    coalesce(abs(rate_change) > 1, false) AS churn_alert,
    last_landed_at,
    last_landed_at::DATE - snapshot_date > 2 AS late_alert
FROM figures
WINDOW w AS (ORDER BY snapshot_date)
