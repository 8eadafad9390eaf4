WITH ${newest_download},
metrics AS (
    SELECT 'bronze' AS layer, 'raw_lines' AS metric, count(*) AS figure
    FROM landing_lines SEMI JOIN chosen USING (download_id)
    WHERE file_name LIKE '%.csv'
    UNION ALL SELECT 'silver', 'total_records', count(*) FROM silver
    UNION ALL SELECT 'silver', 'churned_count', count(*) FILTER (churned) FROM silver
    UNION ALL
    SELECT 'gold', metric, figure
    FROM (SELECT COLUMNS(*)::DECIMAL(22, 2) FROM (${headlines_of_silver}))
    UNPIVOT INCLUDE NULLS (figure FOR metric IN (COLUMNS(*)))
)
SELECT layer, metric, if(EXISTS (FROM chosen), figure, NULL)::DECIMAL(22, 2) AS metric_value FROM metrics
