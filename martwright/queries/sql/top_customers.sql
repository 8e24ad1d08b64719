SELECT (row_number() OVER (ORDER BY coalesce(sum(line_total), 0) DESC, customer_id))::INTEGER
           AS sales_rank,
       customer_id, $total(line_total) AS total_sales, count(DISTINCT sales_order_id) AS order_count
FROM sales_lines GROUP BY customer_id ORDER BY sales_rank LIMIT 50
