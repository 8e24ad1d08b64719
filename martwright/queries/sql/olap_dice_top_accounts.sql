SELECT (row_number() OVER (ORDER BY coalesce(sum(line_total), 0) DESC, name NULLS LAST, color,
                                    year_month, account_number NULLS LAST))::INTEGER AS sales_rank,
       name AS product_name, color, year_month, account_number, $total(line_total) AS total_sales,
       $quantity(order_qty) AS total_qty
FROM facts
WHERE online_order_flag = 1 AND color IN ('Black', 'Silver')
  AND order_date::DATE BETWEEN '2022-01-01' AND '2023-12-31'
GROUP BY name, color, year_month, account_number ORDER BY sales_rank LIMIT 20
