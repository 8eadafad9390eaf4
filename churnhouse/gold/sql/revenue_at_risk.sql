SELECT
    (sign(lost) * sign(earned) * ((2000 * abs(lost) + abs(earned)) // (2 * abs(earned))) * 0.1)::DECIMAL(22, 1)
        AS at_risk_percent,
    (lost * 0.12)::DECIMAL(24, 2) AS annual_revenue_impact
FROM (
    SELECT (at_risk_revenue * 100)::BIGINT AS lost, nullif(total_monthly_revenue * 100, 0)::BIGINT AS earned
    FROM (${executive_summary})
)
