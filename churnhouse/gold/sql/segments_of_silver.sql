-- The churn summary of the relation `silver`.
SELECT ${segment_columns} FROM (SELECT customer_segment, ${group_measures} FROM silver GROUP BY ALL)
