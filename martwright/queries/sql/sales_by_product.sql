SELECT product_id, $total(line_total) AS total_sales, $quantity(order_qty) AS total_qty,
       count(DISTINCT sales_order_id) AS order_count, name, color, list_price,
       row_number() OVER (ORDER BY coalesce(sum(line_total), 0) DESC, product_id) AS sales_rank
FROM sales_lines LEFT JOIN products USING (product_id)
GROUP BY product_id, name, color, list_price
