SELECT year_month, count(*) AS fact_rows, count(DISTINCT customer_id) AS customer_count,
       $quantity(order_qty) AS total_qty, $total(line_total) AS total_sales
FROM facts GROUP BY ALL
