SELECT l.* EXCLUDE (drop_date), if(d.line_no IS NULL, 'inserted', 'updated') AS origin, drop_date
FROM landed_details l LEFT JOIN details d USING (sales_order_id, sales_order_detail_id)
UNION ALL
SELECT sales_order_id, sales_order_detail_id, product_id, order_qty, unit_price, line_total,
       'kept', NULL
FROM details ANTI JOIN landed_details USING (sales_order_id, sales_order_detail_id)
