WITH turns AS (
    SELECT
        customer_id, snapshot_date, if(churned, 'churned', 'returned') AS event_kind,
        lag(snapshot_date) OVER w AS previous_date
    FROM (${cleaned_snapshots})
    WHERE customer_id IS NOT NULL AND churned IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date)
    QUALIFY churned != lag(churned) OVER w
)
SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY snapshot_date)::INTEGER AS event_no FROM turns
