WITH ${numbered_snapshots},
states AS (
    SELECT n, customer_id, to_json(state) AS state
    FROM (
        SELECT * EXCLUDE (row_id, snapshot_date, source_file, landed_at, avg_monthly_revenue, customer_segment)
        FROM listed
    ) state
),
compared AS (
    SELECT n, customer_id, old.state AS was, new.state AS became
    FROM states new FULL JOIN (SELECT * REPLACE (n + 1 AS n) FROM states) old USING (n, customer_id)
)
SELECT
    snapshot_date, customer_id,
    CASE WHEN was IS NULL THEN 'added' WHEN became IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
    CASE WHEN change_kind = 'changed' THEN array_to_string(
        [k FOR k IN json_keys(was) IF k != 'n' AND (was ->> k) IS DISTINCT FROM (became ->> k)], ','
    ) END AS changed_columns
FROM compared JOIN calendar USING (n)
WHERE n > 1 AND (change_kind != 'changed' OR changed_columns != '')
