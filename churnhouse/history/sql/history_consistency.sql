WITH kept AS (
    FROM (${typed_history})
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, customer_id ORDER BY row_id) = 1
),
steps AS (
    SELECT
        customer_id, snapshot_date, lag(snapshot_date) OVER w AS previous_date,
        read_tenure::BIGINT - lag(read_tenure) OVER w AS months,
        read_total - lag(read_total) OVER w AS billed,
        churned AND lag(churned) OVER w AS gone
    FROM kept
    WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date)
)
SELECT customer_id, snapshot_date, rule_name, previous_date, amount::DECIMAL(13, 2) AS value_change
FROM (
    SELECT *, 'tenure_fell' AS rule_name, months AS amount FROM steps WHERE months < 0
    UNION ALL SELECT *, 'total_fell', billed FROM steps WHERE billed < 0
    UNION ALL SELECT *, 'billed_after_churn', billed FROM steps WHERE gone AND billed > 0
)
