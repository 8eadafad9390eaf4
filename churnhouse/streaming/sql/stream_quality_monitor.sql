SELECT
    date_trunc('hour', timezone('UTC', landed_at)) AS window_start,
    count(*) AS row_count,
    count(*) FILTER (coalesce(customerid, '') IN ${missing_tokens}) AS missing_ids,
    count(*) - count(*) FILTER (
        regexp_full_match(tenure, ${number_pattern})
        AND regexp_full_match(monthlycharges, ${number_pattern})
        AND (totalcharges = ' ' OR regexp_full_match(totalcharges, ${number_pattern}))
    ) AS bad_numbers,
    count(*) FILTER (coalesce(churn, '') NOT IN ('Yes', 'No')) AS bad_labels,
    count(*) FILTER (timezone('UTC', landed_at)::DATE - snapshot_date > 2) AS late_rows
FROM bronze_history
GROUP BY ALL
