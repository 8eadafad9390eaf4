WITH ${parsed_files},
kinds AS (
    SELECT download_id, file_name, column_no, CASE
        WHEN cell IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(cell, ${number_pattern}) THEN 'text'
        WHEN regexp_matches(cell, '[.eE]') OR try_cast(cell AS BIGINT) IS NULL THEN 'float'
        ELSE 'integer'
    END AS kind
    FROM good_cells
)
SELECT
    download_id, file_name, column_no::INTEGER AS column_no, column_name,
    count(*) FILTER (kind = 'missing') AS missing_cells,
    count(*) FILTER (kind = 'integer') AS integer_cells,
    count(*) FILTER (kind = 'float') AS float_cells,
    count(*) FILTER (kind = 'text') AS text_cells,
    CASE
        WHEN text_cells > 0 OR count(kind) = 0 THEN 'text'
        WHEN integer_cells = count(kind) THEN 'integer'
        ELSE 'float'
    END AS inferred_type
FROM (SELECT *, generate_subscripts(names, 1) AS column_no, unnest(names) AS column_name FROM files)
LEFT JOIN kinds USING (download_id, file_name, column_no)
GROUP BY download_id, file_name, column_no, column_name
