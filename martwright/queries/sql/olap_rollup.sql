SELECT grain, period, if(grain = 'year', NULL, monthname(order_date)) AS month_name,
       $total(line_total) AS total_sales, $quantity(order_qty) AS total_qty,
       count(DISTINCT sales_order_id) AS order_count, count(DISTINCT customer_id) AS unique_customers
FROM (
    SELECT *, unnest(['day', 'month', 'year']) AS grain,
           left(order_date::VARCHAR, unnest([10, 7, 4])) AS period
    FROM calendar_facts
) GROUP BY ALL
