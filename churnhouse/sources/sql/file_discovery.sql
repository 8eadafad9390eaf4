SELECT
    download_id,
    count(DISTINCT file_name) AS file_count,
    count(DISTINCT file_name) FILTER (file_name LIKE '%.csv') AS csv_count,
    min(file_name) FILTER (file_name LIKE '%.csv') AS first_csv,
    CASE WHEN file_count = 0 THEN 'no_files' WHEN csv_count = 0 THEN 'no_csv' ELSE 'found' END AS outcome
FROM downloads LEFT JOIN landing_lines USING (download_id)
GROUP BY download_id
