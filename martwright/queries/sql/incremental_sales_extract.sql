SELECT line_no, sales_order_id, sales_order_detail_id, product_id, order_qty,
       $amount(unit_price) AS unit_price, $amount(line_total) AS line_total
FROM src_order_detail
WHERE sales_order_id IN (
    SELECT sales_order_id FROM src_order_header WHERE $time(order_date) > '2024-06-01')
