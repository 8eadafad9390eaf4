SELECT 'before' AS moment, * FROM (${executive_summary})
UNION ALL
SELECT 'after', * FROM (WITH silver AS (${silver_load}) ${headlines_of_silver})
