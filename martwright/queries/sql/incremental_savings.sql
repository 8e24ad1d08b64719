SELECT *, if(full_rows = 0, 0, 100 * (1 - incremental_rows / full_rows)) AS reduction_pct
FROM (
    SELECT 'product' AS source_name, TIMESTAMP '2024-01-01' AS watermark,
           min($time(modified_date)) AS earliest, max($time(modified_date)) AS latest,
           count(*) AS full_rows,
           count(*) FILTER ($time(modified_date) > '2024-01-01') AS incremental_rows
    FROM src_product
    UNION ALL
    SELECT 'order_detail', TIMESTAMP '2024-06-01', min($time(order_date)), max($time(order_date)),
           (SELECT count(*) FROM src_order_detail),
           (SELECT count(*) FROM src_order_detail WHERE sales_order_id IN (
               SELECT sales_order_id FROM src_order_header WHERE $time(order_date) > '2024-06-01'))
    FROM src_order_header
)
