SELECT
    snapshot_date, source_file, count(DISTINCT row_id) AS row_count, min(row_id) AS first_row_id,
    max(row_id) AS last_row_id, timezone('UTC', max(landed_at)) AS last_landed_at
FROM bronze_history
GROUP BY ALL
