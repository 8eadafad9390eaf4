WITH numbers AS (
    SELECT
        row_number() OVER () AS row_no,
        len([held FOR held IN [${addon_names}] IF held = 'Yes'])::DOUBLE AS addon_count,
        churned::DOUBLE AS churned, monthly_charges::DOUBLE AS monthly_charges, tenure::DOUBLE AS tenure,
        total_charges::DOUBLE AS total_charges
    FROM staged_customers
    WHERE churned IS NOT NULL
),
ranked AS MATERIALIZED (
    SELECT
        *, rank() OVER (PARTITION BY measure ORDER BY x) + (count(*) OVER (PARTITION BY measure, x) - 1) / 2 AS x_rank
    FROM numbers UNPIVOT (x FOR measure IN (COLUMNS(* EXCLUDE (row_no))))
),
names AS (SELECT unnest(['addon_count', 'churned', 'monthly_charges', 'tenure', 'total_charges']) AS measure),
pairs AS (SELECT a.measure AS measure_a, b.measure AS measure_b FROM names a JOIN names b ON a.measure < b.measure)
SELECT
    measure_a, measure_b, count(a.x) AS row_count,
    nullif(corr(a.x, b.x), 'nan') AS pearson,
    nullif(corr(a.x_rank, b.x_rank), 'nan') AS spearman
FROM pairs
LEFT JOIN ranked a ON a.measure = measure_a
LEFT JOIN ranked b ON b.measure = measure_b AND b.row_no = a.row_no
GROUP BY ALL
