SELECT *, (${count_rows}) AS total_records FROM (${group_count})
