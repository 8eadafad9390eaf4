SELECT
    row_id,
    multiplelines AS raw_multiple_lines,
    onlinesecurity AS raw_online_security,
    onlinebackup AS raw_online_backup,
    deviceprotection AS raw_device_protection,
    techsupport AS raw_tech_support,
    streamingtv AS raw_streaming_tv,
    streamingmovies AS raw_streaming_movies,
    multiple_lines, online_security, online_backup, device_protection, tech_support, streaming_tv, streaming_movies
FROM raw_customers JOIN (${typed_export}) USING (row_id)
