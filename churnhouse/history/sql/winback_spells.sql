WITH ${numbered_snapshots},
starts AS (
    SELECT
        customer_id, snapshot_date AS churned_on, tenure AS tenure_at_churn,
        lag(monthly_charges) OVER w AS charges_before
    FROM listed
    WHERE churned IS NOT NULL
    WINDOW w AS (PARTITION BY customer_id ORDER BY n)
    QUALIFY churned AND NOT lag(churned) OVER w
)
SELECT
    starts.*, snapshot_date AS returned_on, monthly_charges AS charges_after,
    (snapshot_date - churned_on)::INTEGER AS days_away
FROM starts
ASOF LEFT JOIN (FROM listed WHERE NOT churned) back
    ON back.customer_id = starts.customer_id AND churned_on < snapshot_date
