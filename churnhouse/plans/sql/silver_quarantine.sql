SELECT row_id, source_file, customer_id, CASE
    WHEN customer_id IS NULL THEN 'missing_id'
    WHEN row_id > min(row_id) OVER (PARTITION BY customer_id) THEN 'duplicate_id'
    WHEN length(gender) > 10
        OR length(contract_type) > 30
        OR greatest(length(customer_id), length(payment_method)) > 50
        OR greatest(
            length(multiple_lines), length(internet_service), length(online_security), length(online_backup),
            length(device_protection), length(tech_support), length(streaming_tv), length(streaming_movies)
        ) > 20 THEN 'too_long'
    WHEN total_charges < 0 THEN 'negative_total'
END AS reason
FROM (${cleaned_export})
QUALIFY reason IS NOT NULL
