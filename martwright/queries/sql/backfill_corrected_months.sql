SELECT year_month, count(drop_date) AS corrected_lines, $total(old_total) AS sales_before,
       $total(new_total) AS sales_after, $quantity(new_qty) AS qty_after
FROM (
    SELECT strftime(order_date, '%Y-%m') AS year_month, drop_date, s.line_total AS old_total,
           if(drop_date IS NULL, s.line_total, l.line_total) AS new_total,
           if(drop_date IS NULL, s.order_qty, l.order_qty) AS new_qty
    FROM sales_lines s LEFT JOIN landed_details l USING (sales_order_id, sales_order_detail_id)
    WHERE order_date IS NOT NULL
)
GROUP BY year_month HAVING count(drop_date) > 0
