SELECT source_name, (row_number() OVER (PARTITION BY source_name ORDER BY line_no))::INTEGER
       AS position, line_no, array_to_string([coalesce(cell, '') FOR cell IN cells[2:]], chr(9))
       AS record
FROM (
    SELECT 'product' AS source_name, line_no::BIGINT AS line_no, [*COLUMNS(*)] AS cells
    FROM (SELECT COLUMNS(*)::VARCHAR FROM src_product)
    UNION ALL SELECT 'customer', line_no::BIGINT, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM src_customer)
    UNION ALL SELECT 'order_header', line_no::BIGINT, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM src_order_header)
    UNION ALL SELECT 'order_detail', line_no::BIGINT, [*COLUMNS(*)]
    FROM (SELECT COLUMNS(*)::VARCHAR FROM src_order_detail)
) QUALIFY position <= 5
