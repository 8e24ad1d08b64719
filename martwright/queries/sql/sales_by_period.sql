SELECT grain, period, $total(line_total) AS total_sales, $quantity(order_qty) AS total_qty,
       count(DISTINCT sales_order_id) AS order_count
FROM (
    SELECT *, unnest(['day', 'month', 'year']) AS grain,
           left(order_date::VARCHAR, unnest([10, 7, 4])) AS period
    FROM sales_lines WHERE order_date IS NOT NULL
) GROUP BY ALL
