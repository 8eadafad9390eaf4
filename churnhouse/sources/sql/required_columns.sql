WITH ${parsed_files},
required AS (SELECT download_id, file_name, unnest(${required_names}) AS column_name, loadable FROM files),
found AS (SELECT download_id, file_name, unnest(names) AS column_name, loadable FROM files)
SELECT download_id, file_name, column_name, 'missing' AS problem, loadable FROM (FROM required EXCEPT FROM found)
UNION ALL
SELECT download_id, file_name, column_name, 'extra', loadable FROM (FROM found EXCEPT FROM required)
