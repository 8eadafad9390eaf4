SELECT snapshot_date, ${segment_columns}
FROM (SELECT snapshot_date, customer_segment, ${group_measures} FROM (${cleaned_snapshots}) GROUP BY ALL)
