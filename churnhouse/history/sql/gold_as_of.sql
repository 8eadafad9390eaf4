WITH landed AS (SELECT *, timezone('UTC', landed_at)::DATE AS landed_on FROM (${cleaned_history})),
days AS (
    SELECT landed_on AS as_of_date, max(max(snapshot_date)) OVER (ORDER BY landed_on) AS snapshot_date
    FROM landed
    GROUP BY landed_on
),
shown AS (
    FROM days JOIN landed USING (snapshot_date)
    WHERE landed_on <= as_of_date
    QUALIFY row_number() OVER (PARTITION BY as_of_date, customer_id ORDER BY row_id) = 1
)
SELECT
    as_of_date, snapshot_date, customers AS total_customers, churners AS total_churned,
    monthly AS total_monthly_revenue, churned_monthly AS at_risk_revenue, last_day <= as_of_date AS is_complete
FROM (SELECT as_of_date, snapshot_date, ${group_measures} FROM shown GROUP BY ALL)
JOIN (SELECT snapshot_date, max(landed_on) AS last_day FROM landed GROUP BY ALL) USING (snapshot_date)
