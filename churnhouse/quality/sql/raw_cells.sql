-- One row per cell of the raw export, null where it is missing.
SELECT row_id, column_name, if(cell IN ${missing_tokens}, NULL, cell) AS cell
FROM raw_customers UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, source_file))))
