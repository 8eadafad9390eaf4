WITH silver AS (${clean_customers}) ${revenue_of_silver}
