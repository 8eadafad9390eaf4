-- The raw columns in table order.
SELECT lower(unnest(names)) AS column_name, generate_subscripts(names, 1) AS column_no
FROM (SELECT ${required_names} AS names)
