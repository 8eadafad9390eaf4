WITH curve AS (SELECT [contract_type]::VARCHAR AS contract, tenure, survival FROM (${tenure_survival})),
months AS (SELECT *, unnest(generate_series(tenure::BIGINT + 1, tenure::BIGINT + 36)) AS month_no FROM curve),
outlook AS (
    SELECT months.contract, months.tenure, sum(curve.survival / months.survival) AS expected_months
    FROM months ASOF JOIN curve ON curve.contract = months.contract AND month_no >= curve.tenure
    GROUP BY ALL
)
SELECT
    customer_id, contract_type, outlook.tenure, monthly_charges, expected_months,
    expected_months * monthly_charges AS expected_revenue
FROM staged_customers JOIN outlook ON contract = [contract_type]::VARCHAR AND outlook.tenure = staged_customers.tenure
WHERE NOT churned AND customer_id IS NOT NULL
