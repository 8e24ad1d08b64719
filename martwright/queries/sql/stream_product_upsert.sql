SELECT * EXCLUDE (line_no)
FROM (
    SELECT *, 'snapshot' AS origin, NULL::BIGINT AS line_no FROM product_snapshot
    UNION ALL
    SELECT product_id, $trim(name), $trim(product_number), $color(color), $amount(standard_cost),
           $amount(list_price), $time(modified_date), 'stream', line_no
    FROM src_product
) WHERE product_id IS NOT NULL AND modified_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY modified_date DESC, origin, line_no) = 1
