SELECT * EXCLUDE (applied_requests) FROM edited_customers
