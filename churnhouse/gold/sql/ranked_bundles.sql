-- The service model with each row's rank.
SELECT
    row_number() OVER (ORDER BY churn_rate_percent DESC, internet_service, online_security, tech_support)::INTEGER
        AS rank_no,
    *
FROM (${service_churn_correlation})
