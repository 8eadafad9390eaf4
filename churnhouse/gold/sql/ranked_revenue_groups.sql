-- The revenue analysis with each row's rank.
SELECT row_number() OVER (ORDER BY total_monthly_revenue DESC, contract_type, payment_method)::INTEGER AS rank_no, *
FROM (${revenue_analysis})
