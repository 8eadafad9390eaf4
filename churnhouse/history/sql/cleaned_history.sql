-- Every row of the history, cleaned.
WITH raw AS (FROM bronze_history) FROM (${cleaned_rows})
