-- Leaves out: calculated_at
WITH silver AS (${conform_schema}) ${segments_of_silver}
