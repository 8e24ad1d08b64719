SELECT customer_id, $total(line_total) AS total_sales, $quantity(order_qty) AS total_qty,
       count(DISTINCT sales_order_id) AS order_count
FROM sales_lines GROUP BY customer_id
