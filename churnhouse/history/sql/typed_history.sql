-- Every row of the history with typed values.
WITH raw AS (FROM bronze_history) FROM (${typed_rows})
