WITH cells AS (${raw_cells}),
dropped AS (
    SELECT row_id, customer_id, min(row_id) OVER (PARTITION BY customer_id) AS kept_row_id
    FROM (${typed_export})
    WHERE customer_id IS NOT NULL
    QUALIFY row_id > kept_row_id
),
conflicts AS (
    SELECT own.column_name, customer_id
    FROM dropped
    JOIN cells own USING (row_id)
    JOIN cells kept ON kept.row_id = kept_row_id AND kept.column_name = own.column_name
    WHERE own.cell IS DISTINCT FROM kept.cell
)
SELECT
    column_name,
    (SELECT count(*) FROM dropped) AS dropped_rows,
    count(customer_id) AS conflicting_rows,
    count(DISTINCT customer_id) AS conflicting_ids
FROM (${raw_column_names}) LEFT JOIN conflicts USING (column_name)
WHERE column_name != 'customerid'
GROUP BY column_name
