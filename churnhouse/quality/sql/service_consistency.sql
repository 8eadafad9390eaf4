WITH cells AS (${raw_cells}),
findings AS (
    SELECT row_id, column_name, column_no, CASE
        WHEN column_no BETWEEN 10 AND 15 AND internet_service = 'No' AND cell = 'Yes' THEN 'addon_without_internet'
        WHEN column_no BETWEEN 10 AND 15 AND internet_service != 'No' AND cell = 'No internet service'
            THEN 'internet_denied'
        WHEN column_name = 'multiplelines' AND phoneservice = 'No' AND cell = 'Yes' THEN 'lines_without_phone'
        WHEN column_name = 'multiplelines' AND phoneservice = 'Yes' AND cell = 'No phone service' THEN 'phone_denied'
    END AS rule_name, customer_id
    FROM cells
    JOIN (${raw_column_names}) USING (column_name)
    JOIN (${typed_export}) USING (row_id)
    JOIN raw_customers USING (row_id)
)
SELECT row_id, rule_name, customer_id, string_agg(column_name, ',' ORDER BY column_no) AS offending_columns
FROM findings
WHERE rule_name IS NOT NULL
GROUP BY ALL
