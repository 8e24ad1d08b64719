SELECT name, color, year_month, $total(line_total) AS total_sales, $quantity(order_qty) AS total_qty
FROM facts
WHERE color IN ('Black', 'Silver') AND year(order_date) BETWEEN 2022 AND 2024 AND name IS NOT NULL
GROUP BY ALL
