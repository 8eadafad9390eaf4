SELECT
    max(row_count) AS row_count,
    count(*)::INTEGER AS column_count,
    string_agg(column_name, ',' ORDER BY column_no) AS column_names,
    sum(total_bytes)::BIGINT AS total_bytes,
    sum(missing_count) > 0 AS has_nulls,
    coalesce(string_agg(column_name, ',' ORDER BY column_no) FILTER (missing_count > 0), '') AS null_columns
FROM (${column_profile}) JOIN (${raw_column_names}) USING (column_name)
