SELECT payment_method, monthly AS total_monthly_revenue, lifetime AS total_lifetime_revenue
FROM (SELECT payment_method, ${group_measures} FROM staged_customers GROUP BY ALL)
