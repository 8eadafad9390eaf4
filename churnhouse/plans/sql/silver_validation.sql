WITH silver AS (${silver_load})
SELECT
    customer_segment,
    count(*) AS segment_count,
    (SELECT count(*) FROM silver) AS total_records,
    (SELECT count(DISTINCT customer_id) FROM silver) AS unique_customers,
    (SELECT count(*) FROM silver WHERE churned) AS churned_count,
    (SELECT count(*) - count(customer_id) FROM silver) AS null_check,
    (SELECT ${churn_rate} FROM silver) AS churn_rate_percent
FROM silver
GROUP BY customer_segment
