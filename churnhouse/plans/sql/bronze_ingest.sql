WITH ${parsed_files},
counts AS (
    SELECT download_id, file_name, count(*) FILTER (good) AS good, count(*) FILTER (NOT good) AS bad
    FROM records GROUP BY download_id, file_name
),
gaps AS (
    SELECT download_id, file_name, list_sort(list(DISTINCT column_no)) AS positions
    FROM good_cells WHERE cell IS NULL GROUP BY ALL
)
SELECT
    download_id, file_name,
    timezone('UTC', downloaded_at)::DATE AS ingest_date,
    coalesce(good, 0) AS row_count,
    coalesce(bad, 0) AS bad_count,
    len(names)::INTEGER AS column_count,
    coalesce(array_to_string(names, ','), '') AS column_names,
    positions IS NOT NULL AS has_nulls,
    coalesce(array_to_string(list_select(names, positions), ','), '') AS null_columns
FROM files
LEFT JOIN counts USING (download_id, file_name)
LEFT JOIN gaps USING (download_id, file_name)
LEFT JOIN downloads USING (download_id)
