-- total_charges over a positive tenure, rounded in whole cents because DuckDB divides decimals as doubles.
(sign(total_charges) * (((abs(total_charges) * 200)::BIGINT + tenure) // (2 * tenure::BIGINT)) * 0.01)
