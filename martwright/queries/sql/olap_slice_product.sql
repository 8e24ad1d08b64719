SELECT year(order_date)::INTEGER AS year, month(order_date)::INTEGER AS month_number,
       monthname(order_date) AS month_name, $total(line_total) AS total_sales,
       $quantity(order_qty) AS total_qty
FROM calendar_facts WHERE name = 'Tarn Flask Black, 750' GROUP BY ALL
