SELECT
    (SELECT count(*) FROM (${churn_summary})) AS churn_summary,
    (SELECT count(*) FROM (${revenue_analysis})) AS revenue_analysis,
    (SELECT count(*) FROM (${service_churn_correlation})) AS service_churn_correlation
