-- Common table expressions: the `chosen` download and the `silver` rows that it gives.
loadable_records AS (
    FROM (${csv_scan}) ANTI JOIN (FROM (${required_columns}) WHERE NOT loadable) USING (download_id, file_name)
),
chosen AS (
    SELECT download_id FROM downloads SEMI JOIN loadable_records USING (download_id)
    ORDER BY downloaded_at DESC, download_id DESC
    LIMIT 1
),
raw AS (
    SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_id, * EXCLUDE (download_id, file_name, line_no)
    FROM loadable_records SEMI JOIN chosen USING (download_id)
),
silver AS (FROM (${cleaned_rows}) QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id))
