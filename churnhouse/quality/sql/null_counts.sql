SELECT column_name, null_count, (sum(null_count) OVER ())::BIGINT AS null_cells
FROM (SELECT count(*) - count(COLUMNS(*)) FROM staged_customers) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
WHERE null_count > 0
