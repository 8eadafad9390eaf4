SELECT row_id, totalcharges AS raw_total_charges, if(totalcharges = ' ', '0', totalcharges) AS total_charges
FROM raw_customers
