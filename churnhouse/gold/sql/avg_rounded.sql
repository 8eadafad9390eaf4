SELECT internet_service, mean_monthly AS avg_monthly_charges, mean_tenure AS avg_tenure_months
FROM (SELECT internet_service, ${group_measures} FROM staged_customers GROUP BY ALL)
