-- Aggregate: the percentage of rows with churned true, rounded half up in whole hundredths.
(((20000 * count(*) FILTER (churned) + count(*)) // (2 * nullif(count(*), 0))) * 0.01)::DECIMAL(5, 2)
