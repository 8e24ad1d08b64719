SELECT * EXCLUDE (is_known),
       CASE WHEN NOT is_known THEN 'NOT_FOUND' WHEN reference_count > 0 THEN 'BLOCKED'
            ELSE 'ALLOWED' END AS decision
FROM (
    SELECT 'Product' AS entity, request_id, product_id AS record_id,
           (SELECT count(*) FROM src_order_detail d WHERE d.product_id = r.product_id)
               AS reference_count,
           EXISTS (FROM src_product p WHERE p.product_id = r.product_id) AS is_known
    FROM product_requests r WHERE action = 'DELETE'
    UNION
    SELECT 'Customer', request_id, customer_id,
           (SELECT count(*) FROM src_order_header h WHERE h.customer_id = r.customer_id),
           EXISTS (FROM src_customer c WHERE c.customer_id = r.customer_id)
    FROM customer_requests r WHERE action = 'DELETE'
)
