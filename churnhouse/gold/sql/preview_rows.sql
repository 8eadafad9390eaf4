SELECT row_number() OVER (ORDER BY customer_id)::INTEGER AS rank_no, * EXCLUDE (avg_monthly_revenue, customer_segment)
FROM (${conform_schema})
QUALIFY rank_no <= 5
