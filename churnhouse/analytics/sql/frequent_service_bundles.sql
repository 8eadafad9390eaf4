WITH RECURSIVE baskets AS (
    SELECT
        list_sort(list_distinct([
            if(phone_service, 'phone_service', NULL),
            if(multiple_lines = 'Yes', 'multiple_lines', NULL),
            if(online_security = 'Yes', 'online_security', NULL),
            if(online_backup = 'Yes', 'online_backup', NULL),
            if(device_protection = 'Yes', 'device_protection', NULL),
            if(tech_support = 'Yes', 'tech_support', NULL),
            if(streaming_tv = 'Yes', 'streaming_tv', NULL),
            if(streaming_movies = 'Yes', 'streaming_movies', NULL),
            'internet_service=' || nullif(internet_service, 'No')
        ])) AS items,
        churned
    FROM staged_customers
),
subsets(items, churned, chosen, last_index) AS (
    SELECT items, churned, []::VARCHAR[], 0::BIGINT FROM baskets
    UNION ALL
    SELECT items, churned, list_append(chosen, items[next_index]), next_index
    FROM (SELECT *, unnest(generate_series(last_index + 1, len(items))) AS next_index FROM subsets)
)
SELECT
    array_to_string(chosen, '+') AS bundle,
    len(chosen)::INTEGER AS item_count,
    count(*) AS customer_count,
    count(*) FILTER (churned) AS churned_count,
    ${churn_rate} AS churn_rate_percent
FROM subsets
WHERE last_index > 0
GROUP BY chosen
HAVING count(*) >= 10 AND 100 * count(*) >= (SELECT count(*) FROM staged_customers)
