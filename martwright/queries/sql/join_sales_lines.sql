SELECT * EXCLUDE (line_no) FROM sales_lines
