SELECT source_name, column_name, value, count(*) AS row_count
FROM (
    SELECT 'product' AS source_name,
           unnest(['color', 'product_line', 'class', 'style', 'make_flag', 'finished_goods_flag'])
               AS column_name,
           unnest([color, product_line, class, style, make_flag::VARCHAR,
                   finished_goods_flag::VARCHAR]) AS value
    FROM products
    UNION ALL SELECT 'customer', 'territory_id', territory_id::VARCHAR FROM customers
    UNION ALL
    SELECT 'order_header', unnest(['status', 'online_order_flag', 'territory_id', 'ship_method_id']),
           unnest([status, online_order_flag, territory_id, ship_method_id])::VARCHAR
    FROM headers
    UNION ALL SELECT 'order_detail', 'special_offer_id', special_offer_id::VARCHAR FROM details
) GROUP BY ALL
