SELECT year, line AS product_line, $quantity(order_qty) AS total_qty,
       $total(line_total) AS total_sales, $total(cost) AS total_cost,
       sum(line_total - cost)::DOUBLE AS gross_profit,
       100 * gross_profit / nullif(total_sales, 0) AS margin_pct
FROM (
    SELECT year(order_date)::INTEGER AS year, coalesce(nullif(product_line, ''), 'N/A') AS line,
           order_qty, line_total, order_qty * standard_cost::DECIMAL(28, 4) AS cost
    FROM calendar_facts
) WHERE line_total IS NOT NULL AND cost IS NOT NULL
GROUP BY year, line
