FROM (${multi_key_group}) WHERE customer_count >= 10
