-- Leaves out: started_at, finished_at
WITH silver AS (${silver_load}),
stages AS (
    SELECT 1 AS stage_no, 'bronze' AS stage_name, count(*) AS rows_out FROM raw_customers
    UNION ALL SELECT 2, 'silver', count(*) FROM silver
    UNION ALL SELECT 3, 'gold',
        (SELECT count(*) FROM (${segments_of_silver}))
        + (SELECT count(*) FROM (${revenue_of_silver}))
        + (SELECT count(*) FROM (${bundles_of_silver}))
)
SELECT
    stage_no, stage_name, coalesce(lag(rows_out) OVER (ORDER BY stage_no), rows_out) AS rows_in, rows_out,
    'success' AS stage_status, NULL::VARCHAR AS error_text
FROM stages
