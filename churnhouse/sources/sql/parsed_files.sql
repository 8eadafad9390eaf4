-- Common table expressions: `files` with their header names, and their `records` with cells.
contents AS (
    SELECT download_id, file_name, line_no, regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g') AS content
    FROM landing_lines
    WHERE file_name LIKE '%.csv'
),
split_lines AS (
    SELECT
        download_id, file_name, line_no,
        line_no = min(line_no) OVER (PARTITION BY download_id, file_name) AS is_header,
        CASE WHEN regexp_full_match(',' || content, '(,("([^"]|"")*"|[^",]*))+') THEN [
            if(cell LIKE ',"%', replace(cell[3:-2], '""', '"'), cell[2:])
            FOR cell IN regexp_extract_all(',' || content, ',("([^"]|"")*"|[^",]*)')
        ] END AS cells
    FROM contents
    WHERE NOT regexp_full_match(content, ' *')
),
files AS (
    SELECT download_id, file_name, coalesce(cells, []) AS names, list_has_all(names, ${required_names}) AS loadable
    FROM (SELECT DISTINCT download_id, file_name FROM contents)
    LEFT JOIN (FROM split_lines WHERE is_header) USING (download_id, file_name)
),
records AS (
    SELECT *, coalesce(len(cells) <= len(names), false) AS good
    FROM split_lines JOIN files USING (download_id, file_name)
    WHERE NOT is_header
),
good_cells AS (
    SELECT
        download_id, file_name, line_no, column_no,
        if(cells[column_no] IN ${missing_tokens}, NULL, cells[column_no]) AS cell
    FROM (SELECT *, generate_subscripts(names, 1) AS column_no FROM records WHERE good)
)
