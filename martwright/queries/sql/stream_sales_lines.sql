SELECT sales_order_id, sales_order_detail_id, product_id, customer_id, territory_id, order_date,
       order_qty, line_total
FROM sales_lines WHERE order_date > '2024-06-01'
