SELECT * RENAME (
    customerid AS customer_id, seniorcitizen AS senior_citizen, phoneservice AS phone_service,
    multiplelines AS multiple_lines, internetservice AS internet_service, onlinesecurity AS online_security,
    onlinebackup AS online_backup, deviceprotection AS device_protection, techsupport AS tech_support,
    streamingtv AS streaming_tv, streamingmovies AS streaming_movies, contract AS contract_type,
    paperlessbilling AS paperless_billing, paymentmethod AS payment_method, monthlycharges AS monthly_charges,
    totalcharges AS total_charges, churn AS churned
)
FROM raw_customers
