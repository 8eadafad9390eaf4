WITH limits(column_name, max_length) AS (
    VALUES ('customerid', 50), ('gender', 10), ('multiplelines', 20), ('internetservice', 20), ('onlinesecurity', 20),
        ('onlinebackup', 20), ('deviceprotection', 20), ('techsupport', 20), ('streamingtv', 20),
        ('streamingmovies', 20), ('contract', 30), ('paymentmethod', 50)
),
checks AS (
    SELECT column_name, max_length, unnest(CASE
        WHEN max_length IS NOT NULL THEN ['too_long']
        WHEN column_name IN ('tenure', 'monthlycharges', 'totalcharges') THEN ['not_a_number', 'overflow']
        ELSE ['not_a_flag']
    END) AS check_name
    FROM (${raw_column_names}) LEFT JOIN limits USING (column_name)
),
verdicts AS (
    SELECT column_name, check_name, row_id, regexp_full_match(cell, ${number_pattern}) AS is_number, CASE
        WHEN check_name = 'too_long' THEN length(cell) > max_length
        WHEN check_name = 'not_a_number' THEN NOT is_number
        WHEN column_name = 'tenure' THEN is_number AND read_tenure IS NULL
        WHEN column_name = 'monthlycharges' THEN is_number AND read_monthly IS NULL
        WHEN column_name = 'totalcharges' THEN is_number AND read_total IS NULL
        WHEN column_name = 'seniorcitizen' THEN NOT (is_number AND try_cast(cell AS DOUBLE) IN (0, 1))
        WHEN column_name = 'churn' THEN cell NOT IN ('Yes', 'No')
        ELSE cell NOT IN ('Yes', 'No', 'No phone service', 'No internet service')
    END AS failed
    FROM checks
    LEFT JOIN (FROM (${raw_cells}) JOIN (${typed_export}) USING (row_id) WHERE cell IS NOT NULL) USING (column_name)
)
SELECT
    column_name, check_name, count(row_id) AS checked_cells, count(*) FILTER (failed) AS failed_cells,
    min(row_id) FILTER (failed) AS first_row_id
FROM verdicts
GROUP BY ALL
