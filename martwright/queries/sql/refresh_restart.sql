SELECT year(order_date)::INTEGER AS order_year, count(*) AS fact_rows,
       count(DISTINCT sales_order_id) AS order_count, $quantity(order_qty) AS total_qty,
       $total(line_total) AS total_sales
FROM facts GROUP BY ALL
