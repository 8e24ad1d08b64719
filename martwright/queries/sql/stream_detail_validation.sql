SELECT key_id AS sales_order_id, count(*) AS received_rows,
       count(*) FILTER (zone = 'valid') AS valid_rows,
       count(*) FILTER (zone = 'duplicates') AS duplicate_rows,
       count(*) FILTER (zone = 'invalid') AS invalid_rows, $total(line_total) AS valid_sales
FROM zoned LEFT JOIN details USING (line_no) WHERE source_name = 'order_detail' GROUP BY key_id
