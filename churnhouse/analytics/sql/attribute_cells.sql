-- One row per staged customer and attribute.
FROM (SELECT churned, monthly_charges, COLUMNS(* EXCLUDE (churned, monthly_charges))::VARCHAR FROM staged_customers)
UNPIVOT INCLUDE NULLS (attribute_value FOR attribute_name IN (${attribute_names}))
