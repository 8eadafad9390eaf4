SELECT
    download_id, file_name,
    row_number() OVER (PARTITION BY download_id, file_name ORDER BY line_no)::INTEGER AS preview_no,
    line_no, line_text
FROM landing_lines
WHERE file_name LIKE '%.csv'
QUALIFY preview_no <= 10
