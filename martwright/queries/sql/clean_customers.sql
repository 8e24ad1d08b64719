SELECT * EXCLUDE (line_no) FROM customers
