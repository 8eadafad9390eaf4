SELECT rank_no, internet_service, online_security, tech_support, customer_count, churn_rate_percent
FROM (${ranked_bundles})
WHERE rank_no <= 10
