SELECT
    row_id,
    raw_customers.partner AS raw_partner,
    raw_customers.dependents AS raw_dependents,
    phoneservice AS raw_phone_service,
    paperlessbilling AS raw_paperless_billing,
    typed.partner, typed.dependents, phone_service, paperless_billing
FROM raw_customers JOIN (${typed_export}) typed USING (row_id)
