-- Leaves out: calculated_at
WITH silver AS (FROM staged_customers) ${revenue_of_silver}
