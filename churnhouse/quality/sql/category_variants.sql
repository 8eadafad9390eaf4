WITH spellings AS (
    SELECT
        column_name, cell AS spelling,
        regexp_replace(trim(lower(cell), ' '), ' +', ' ', 'g') AS folded,
        count(*) AS row_count
    FROM (${raw_cells})
    WHERE cell IS NOT NULL AND column_name IN ('gender', 'internetservice', 'contract', 'paymentmethod', 'churn')
    GROUP BY ALL
)
SELECT
    column_name, spelling, folded,
    first(spelling) OVER (PARTITION BY column_name, folded ORDER BY row_count DESC, spelling) AS preferred,
    row_count
FROM spellings
QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1
