SELECT churners AS churned_customers, retained AS retained_customers
FROM (SELECT ${group_measures} FROM staged_customers)
