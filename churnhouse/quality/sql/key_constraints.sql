SELECT
    snapshot_date, customer_id,
    if(customer_id IS NULL, 'null_key', 'repeated_key') AS violation,
    count(*) AS row_count,
    count(DISTINCT row_id) AS distinct_row_ids,
    count(DISTINCT source_file) AS file_count,
    min(row_id) AS kept_row_id
FROM (${typed_history})
GROUP BY snapshot_date, customer_id
HAVING customer_id IS NULL OR count(*) > 1
