WITH checked AS (
    SELECT 'stored' AS checked_set, customer_id, tenure, monthly_charges, total_charges FROM staged_customers
    UNION ALL
    SELECT 'incoming', customer_id, tenure, monthly_charges, total_charges FROM (${clean_customers})
),
counts AS (
    SELECT
        checked_set,
        count(tenure) AS checked_rows,
        count(tenure) - count(customer_id) AS id_not_null,
        count(customer_id) - count(DISTINCT customer_id) AS id_unique,
        count(*) FILTER (tenure < 0) AS tenure_not_negative,
        count(*) FILTER (monthly_charges < 0) AS monthly_charges_not_negative,
        count(*) FILTER (total_charges < 0) AS total_charges_not_negative
    FROM unnest(['stored', 'incoming']) row_sets(checked_set) LEFT JOIN checked USING (checked_set)
    GROUP BY checked_set
)
SELECT checked_set, rule_name, checked_rows, failed_rows, failed_rows = 0 AS passed
FROM counts UNPIVOT (failed_rows FOR rule_name IN (COLUMNS(* EXCLUDE (checked_set, checked_rows))))
