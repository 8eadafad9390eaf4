FROM (${cleaned_export}) QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id)
