SELECT (SELECT count(*) FROM products) AS total_products,
       (SELECT count(*) FROM customers) AS total_customers,
       count(DISTINCT sales_order_id) AS total_orders,
       round(coalesce(sum(line_total), 0), 2)::DOUBLE AS total_sales,
       $quantity(order_qty) AS total_qty_sold,
       (SELECT $average(list_price) FROM products WHERE list_price > 0) AS avg_list_price,
       (SELECT $average(h.total_due) FROM loaded_headers h) AS avg_order_value
FROM facts
