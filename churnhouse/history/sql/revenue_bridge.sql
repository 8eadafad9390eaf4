WITH ${numbered_snapshots},
charges AS (
    SELECT
        n, customer_id, if(churned, NULL, monthly_charges) AS charge,
        n = min(n) OVER (PARTITION BY customer_id) AS is_new
    FROM listed
),
pairs AS (
    SELECT n, old.charge AS was, new.charge AS now, new.is_new
    FROM charges new FULL JOIN (SELECT * REPLACE (n + 1 AS n) FROM charges) old USING (n, customer_id)
)
SELECT snapshot_date, coalesce(COLUMNS(* EXCLUDE (snapshot_date)), 0)::DECIMAL(22, 2)
FROM (
    SELECT
        snapshot_date,
        sum(was) AS opening_revenue,
        sum(now) FILTER (was IS NULL AND is_new) AS new_revenue,
        sum(now) FILTER (was IS NULL AND NOT is_new) AS returned_revenue,
        sum(now - was) FILTER (now > was) AS expansion,
        sum(was - now) FILTER (now < was) AS contraction,
        sum(was) FILTER (now IS NULL AND is_new IS NOT NULL) AS churned_revenue,
        sum(was) FILTER (is_new IS NULL) AS vanished_revenue,
        sum(now) AS closing_revenue
    FROM calendar LEFT JOIN pairs USING (n)
    WHERE n > 1
    GROUP BY snapshot_date
)
