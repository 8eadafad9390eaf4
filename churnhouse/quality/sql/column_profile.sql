WITH cells AS (SELECT *, count(cell) OVER (PARTITION BY column_name, cell) AS frequency FROM (${raw_cells}))
SELECT
    column_name,
    count(row_id) AS row_count,
    count(row_id) - count(cell) AS missing_count,
    count(*) FILTER (regexp_full_match(cell, ' +')) AS blank_count,
    count(DISTINCT cell) AS distinct_count,
    max(length(cell))::INTEGER AS max_length,
    coalesce(sum(strlen(cell)), 0)::BIGINT AS total_bytes,
    first(cell ORDER BY frequency DESC, cell) AS top_value,
    coalesce(max(frequency), 0) AS top_count
FROM (${raw_column_names}) LEFT JOIN cells USING (column_name)
GROUP BY column_name
