WITH entries AS (
    SELECT
        'churn_summary' AS section_name, row_number() OVER (ORDER BY customer_segment) AS entry_no, to_json(e) AS entry
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (${churn_summary})) e
    UNION ALL
    SELECT 'revenue_analysis_top10', rank_no::INTEGER, to_json(e)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (${ranked_revenue_groups}) WHERE rank_no <= 10) e
    UNION ALL
    SELECT 'service_churn_top10', rank_no::INTEGER, to_json(e)
    FROM (SELECT COLUMNS(*)::VARCHAR FROM (${ranked_bundles}) WHERE rank_no <= 10) e
    UNION ALL
    SELECT 'executive_summary', 1, to_json(e) FROM (SELECT COLUMNS(*)::VARCHAR FROM (${executive_summary})) e
    UNION ALL
    SELECT 'table_counts', 1, to_json(e) FROM (${table_counts}) e
),
fields AS (
    SELECT
        section_name, entry_no, field_name, entry ->> field_name AS content,
        field_name IN (
            'customer_segment', 'contract_type', 'payment_method', 'internet_service', 'online_security', 'tech_support'
        ) AS is_text
    FROM (SELECT *, unnest(json_keys(entry)) AS field_name FROM entries)
)
SELECT
    section_name, entry_no::INTEGER AS entry_no, field_name,
    if(is_text, content, NULL) AS text_value,
    if(is_text, NULL, content)::DECIMAL(22, 2) AS number_value
FROM fields
WHERE field_name != 'rank_no'
