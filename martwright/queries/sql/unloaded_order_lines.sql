SELECT d.line_no, sales_order_id, sales_order_detail_id, d.product_id, line_total,
       CASE WHEN h.line_no IS NULL THEN 'NO_HEADER' WHEN c.line_no IS NULL THEN 'NO_CUSTOMER'
            WHEN p.line_no IS NULL THEN 'NO_PRODUCT' WHEN order_date IS NULL THEN 'NO_ORDER_DATE'
       END AS obstacle
FROM details d
LEFT JOIN headers h USING (sales_order_id)
LEFT JOIN first_customers c USING (customer_id)
LEFT JOIN first_products p USING (product_id)
WHERE obstacle IS NOT NULL
