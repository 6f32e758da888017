SELECT * EXCLUDE (order_created_at, comment) FROM clean_responses
