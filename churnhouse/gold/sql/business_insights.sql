FROM (${revenue_at_risk}) POSITIONAL JOIN (${highest_churn_segment}) POSITIONAL JOIN (${top_revenue_segment})
WHERE priority_segment IS NOT NULL
