(SELECT 'highest_list_price' AS question, product_id AS record_id, name AS label,
        list_price::DOUBLE AS amount
 FROM products WHERE list_price IS NOT NULL ORDER BY list_price DESC, product_id LIMIT 1)
UNION ALL
(SELECT 'highest_customer_sales', customer_id, account_number, $total(line_total)
 FROM sales_lines LEFT JOIN customers USING (customer_id)
 GROUP BY customer_id, account_number ORDER BY coalesce(sum(line_total), 0) DESC, customer_id LIMIT 1)
