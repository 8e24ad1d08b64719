SELECT request_id, action, product_id, failed = '' AS is_valid, nullif(failed, '') AS failed_fields
FROM (
    SELECT *, concat_ws(',', if(
        action = 'EDIT' OR (product_id > 0 AND NOT EXISTS (
            FROM src_product p WHERE p.product_id = f.product_id)), NULL, 'product_id'),
        nullif(faults, '')) AS failed
    FROM product_forms f WHERE action IN ('ADD', 'EDIT')
)
