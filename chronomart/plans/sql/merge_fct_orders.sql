SELECT * EXCLUDE (run_number) FROM {orders_after_each_run} WHERE run_number = 3
