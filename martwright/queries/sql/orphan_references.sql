SELECT relation, missing_id, count(*) AS orphan_rows, $total(line_total) AS total_sales
FROM (
    SELECT 'sales_product' AS relation, product_id AS missing_id, line_total
    FROM sales_lines ANTI JOIN src_product USING (product_id)
    UNION ALL
    SELECT 'sales_customer', customer_id, line_total
    FROM sales_lines ANTI JOIN src_customer USING (customer_id)
    UNION ALL
    SELECT 'detail_header', sales_order_id, line_total
    FROM details ANTI JOIN src_order_header USING (sales_order_id)
) GROUP BY ALL
