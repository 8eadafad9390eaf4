${service_churn_correlation}
