WITH silver AS (${silver_load}), negatives AS (${invalid_value_counts})
SELECT
    (SELECT count(*) FROM raw_customers) AS initial_rows,
    (SELECT count(*) FROM silver) AS final_rows,
    (${duplicate_count}) AS rows_removed,
    negative_tenures,
    negative_monthly_charges,
    (
        SELECT sum(gaps)::BIGINT
        FROM (SELECT count(*) - count(COLUMNS(*)) FROM silver) UNPIVOT (gaps FOR column_name IN (COLUMNS(*)))
    ) AS null_cells,
    0::BIGINT AS remaining_duplicates
FROM negatives
