SELECT * EXCLUDE (rank_no) FROM (${ranked_revenue_groups}) ORDER BY rank_no
