SELECT renamed.* REPLACE (kept.customer_id AS customer_id)
FROM (${rename_columns}) renamed JOIN (${clean_customers}) kept USING (row_id)
