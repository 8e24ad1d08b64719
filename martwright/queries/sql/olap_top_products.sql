SELECT (row_number() OVER (ORDER BY coalesce(sum(line_total), 0) DESC, product_id))::INTEGER
           AS sales_rank,
       product_id, name AS product_name, color, product_line, $total(line_total) AS total_sales,
       $quantity(order_qty) AS total_qty, count(DISTINCT sales_order_id) AS order_count,
       $average(unit_price) AS avg_unit_price
FROM facts GROUP BY product_id, name, color, product_line ORDER BY sales_rank LIMIT 10
