-- The sixteen attributes.
gender, senior_citizen, partner, dependents, phone_service, multiple_lines, internet_service, online_security,
online_backup, device_protection, tech_support, streaming_tv, streaming_movies, contract_type, paperless_billing,
payment_method
