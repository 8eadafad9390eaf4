-- The first row of each id in each snapshot, cleaned.
FROM (${cleaned_history}) QUALIFY row_number() OVER (PARTITION BY snapshot_date, customer_id ORDER BY row_id) = 1
