SELECT download_id, file_name, count(*) AS line_count FROM landing_lines WHERE file_name LIKE '%.csv' GROUP BY ALL
