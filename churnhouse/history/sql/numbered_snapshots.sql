-- Common table expressions: the `calendar` of snapshots, and the `listed` customers with their snapshot's number.
calendar AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n FROM bronze_history GROUP BY 1),
listed AS (FROM (${cleaned_snapshots}) JOIN calendar USING (snapshot_date) WHERE customer_id IS NOT NULL)
