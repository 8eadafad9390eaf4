WITH strata AS (
    SELECT
        addon,
        count(*) FILTER (held = 'Yes' AND churned) AS a, count(*) FILTER (held = 'Yes' AND NOT churned) AS b,
        count(*) FILTER (held = 'No' AND churned) AS c, count(*) FILTER (held = 'No' AND NOT churned) AS d,
        count(*) AS n
    FROM (${conform_schema}) UNPIVOT (held FOR addon IN (${addon_names}))
    WHERE churned IS NOT NULL AND internet_service != 'No' AND held IN ('Yes', 'No')
    GROUP BY addon, customer_segment, contract_type, internet_service
)
SELECT
    addon,
    coalesce(sum(a + b), 0)::BIGINT AS with_count,
    coalesce(sum(c + d), 0)::BIGINT AS without_count,
    sum(a) * sum(d) / nullif(sum(b) * sum(c), 0) AS crude_odds_ratio,
    sum(a * d / n) / nullif(sum(b * c / n), 0) AS adjusted_odds_ratio
FROM (SELECT column_name AS addon FROM (DESCRIBE SELECT ${addon_names} FROM staged_customers))
LEFT JOIN strata USING (addon)
GROUP BY addon
