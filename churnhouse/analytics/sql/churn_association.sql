WITH observed AS (
    SELECT
        attribute_name, attribute_value, unnest([true, false]) AS label,
        unnest([count(*) FILTER (churned), count(*) FILTER (NOT churned)]) AS seen
    FROM (${attribute_cells})
    WHERE churned IS NOT NULL
    GROUP BY attribute_name, attribute_value
),
cells AS (
    SELECT
        *,
        sum(seen) OVER (PARTITION BY attribute_name) AS n,
        sum(seen) OVER (PARTITION BY attribute_name, attribute_value)
            * sum(seen) OVER (PARTITION BY attribute_name, label) / n AS expected
    FROM observed
)
SELECT
    attribute_name,
    count(*) // 2 AS value_count,
    sum(if(expected > 0, (seen - expected) ** 2 / expected, 0)) AS chi_square,
    sqrt(chi_square / max(n)) AS cramers_v,
    sum(if(seen > 0, seen / n * ln(seen / expected), 0)) AS mutual_information
FROM cells
GROUP BY attribute_name
