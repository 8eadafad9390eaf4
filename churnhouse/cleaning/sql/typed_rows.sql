-- Every row of the relation `raw` with typed values under the silver names, before negatives are corrected.
WITH present AS (
    SELECT
        COLUMNS('^(row_id|source_file|snapshot_date|landed_at)$'),
        list_filter(
            [COLUMNS(lambda c: c NOT IN ('row_id', 'source_file', 'snapshot_date', 'landed_at'))],
            lambda cell: cell NOT IN ${missing_tokens}
        )[1]
    FROM raw
),
numbers AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(seniorcitizen, ${number_pattern}) THEN seniorcitizen::DOUBLE END AS read_senior,
        CASE WHEN regexp_full_match(tenure, ${number_pattern})
            THEN try_cast(trunc(try_cast(tenure AS DECIMAL(38, 24))) AS INTEGER) END AS read_tenure,
        CASE WHEN regexp_full_match(monthlycharges, ${number_pattern})
            THEN try_cast(try_cast(monthlycharges AS DECIMAL(38, 24)) AS DECIMAL(10, 2)) END AS read_monthly,
        CASE WHEN regexp_full_match(totalcharges, ${number_pattern})
            THEN try_cast(try_cast(totalcharges AS DECIMAL(38, 24)) AS DECIMAL(12, 2)) END AS read_total,
        MAP {'Yes': true, 'No': false, 'No phone service': false, 'No internet service': false} AS flag
    FROM present
)
SELECT
    COLUMNS('^(row_id|source_file|snapshot_date|landed_at)$'),
    customerid AS customer_id,
    array_to_string(
        [upper(run[1]) || lower(run[2:]) FOR run IN regexp_extract_all(gender, '\pL+|\PL+')], ''
    ) AS gender,
    CASE read_senior WHEN 1 THEN true WHEN 0 THEN false END AS senior_citizen,
    flag[partner] AS partner,
    flag[dependents] AS dependents,
    coalesce(read_tenure, 0) AS tenure,
    flag[phoneservice] AS phone_service,
    if(multiplelines = 'No phone service', 'No', multiplelines) AS multiple_lines,
    internetservice AS internet_service,
    if(onlinesecurity = 'No internet service', 'No', onlinesecurity) AS online_security,
    if(onlinebackup = 'No internet service', 'No', onlinebackup) AS online_backup,
    if(deviceprotection = 'No internet service', 'No', deviceprotection) AS device_protection,
    if(techsupport = 'No internet service', 'No', techsupport) AS tech_support,
    if(streamingtv = 'No internet service', 'No', streamingtv) AS streaming_tv,
    if(streamingmovies = 'No internet service', 'No', streamingmovies) AS streaming_movies,
    contract AS contract_type,
    flag[paperlessbilling] AS paperless_billing,
    paymentmethod AS payment_method,
    coalesce(read_monthly, 0)::DECIMAL(10, 2) AS monthly_charges,
    coalesce(read_total, 0)::DECIMAL(12, 2) AS total_charges,
    CASE churn WHEN 'Yes' THEN true WHEN 'No' THEN false END AS churned,
    read_tenure,
    read_monthly,
    read_total
FROM numbers
