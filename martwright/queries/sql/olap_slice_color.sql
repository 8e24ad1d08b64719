SELECT year_month, $total(line_total) AS total_sales, $quantity(order_qty) AS total_qty,
       count(DISTINCT sales_order_id) AS order_count
FROM calendar_facts WHERE color = 'Black' GROUP BY ALL
