${silver_load}
