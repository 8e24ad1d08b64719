SELECT row_number() OVER (ORDER BY line_no) AS product_key, product_id, name, product_number,
       color, product_line, class, style, size, standard_cost, list_price,
       p.sell_start_date::DATE AS sell_start_date, p.sell_end_date::DATE AS sell_end_date,
       p.sell_end_date IS NULL AS is_currently_sold,
       line_no IN (SELECT line_no FROM outliers WHERE source_name = 'product') AS is_outlier
FROM products p
