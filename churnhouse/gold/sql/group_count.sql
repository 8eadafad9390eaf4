SELECT customer_segment, count(*) AS customer_count FROM (${conform_schema}) GROUP BY ALL
