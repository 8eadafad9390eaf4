WITH ${newest_download}
SELECT (FROM chosen) AS download_id, * FROM (${segments_of_silver})
