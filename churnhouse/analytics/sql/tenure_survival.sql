WITH counts AS (
    SELECT
        contract_type, tenure,
        (sum(count(*)) OVER (PARTITION BY contract_type ORDER BY tenure DESC))::BIGINT AS at_risk,
        count(*) FILTER (churned) AS churned_count,
        count(*) FILTER (NOT churned) AS censored_count
    FROM staged_customers
    WHERE churned IS NOT NULL
    GROUP BY contract_type, tenure
)
SELECT
    *,
    churned_count / at_risk AS hazard,
    product(1 - churned_count / at_risk) OVER (PARTITION BY contract_type ORDER BY tenure) AS survival
FROM counts
