FROM (${history_backfill}) WHERE snapshot_date = (SELECT max(snapshot_date) FROM bronze_history)
