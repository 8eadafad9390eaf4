SELECT *, ${segment_of_tenure} AS customer_segment FROM (${coerce_integer})
