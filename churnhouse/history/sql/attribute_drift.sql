WITH ${numbered_snapshots},
cells AS (
    FROM (SELECT snapshot_date, COLUMNS(* EXCLUDE (snapshot_date))::VARCHAR FROM listed)
    UNPIVOT INCLUDE NULLS (content FOR attribute_name IN (${attribute_names}))
),
counts AS (SELECT snapshot_date, attribute_name, content, count(*) AS customers FROM cells GROUP BY ALL),
later_dates AS (SELECT DISTINCT snapshot_date FROM listed WHERE n > (SELECT min(n) FROM listed)),
sides AS (
    SELECT snapshot_date, attribute_name, content, customers AS now, 0 AS was
    FROM counts SEMI JOIN later_dates USING (snapshot_date)
    UNION ALL
    SELECT unnest((SELECT list(snapshot_date) FROM later_dates)), attribute_name, content, 0, customers
    FROM counts ANTI JOIN later_dates USING (snapshot_date)
),
shares AS (
    SELECT
        snapshot_date, attribute_name,
        (sum(now) + 0.5) / (sum(sum(now)) OVER w + 0.5 * count(*) OVER w) AS p,
        (sum(was) + 0.5) / (sum(sum(was)) OVER w + 0.5 * count(*) OVER w) AS b
    FROM sides
    GROUP BY snapshot_date, attribute_name, content
    WINDOW w AS (PARTITION BY snapshot_date, attribute_name)
)
SELECT snapshot_date, attribute_name, count(*) AS value_count, sum((p - b) * ln(p / b)) AS stability_index
FROM shares
GROUP BY ALL
