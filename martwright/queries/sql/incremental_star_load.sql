WITH dropped AS (
    SELECT *, fields[3] AS f3, fields[4] AS f4, fields[5] AS f5, fields[9] AS f9,
           fields[10] AS f10, fields[11] AS f11, fields[23] AS f23
    FROM landed WHERE outcome = 'staged' AND NOT keyless
), versions AS (
    SELECT source_name, drop_date, line_no, $integer(first_field) AS id,
           if(source_name = 'order_detail', $integer(second_field), NULL) AS line_id,
           $amount(f10) AS list_price, $time(f3) AS order_date, $integer(f11) AS customer_id,
           $amount(f23) AS total_due, $integer(f4) AS order_qty, $integer(f5) AS product_id,
           $amount(f9) AS line_total
    FROM dropped
    UNION ALL BY NAME
    SELECT 'product' AS source_name, line_no, product_id AS id, list_price FROM products
    UNION ALL BY NAME
    SELECT 'customer' AS source_name, line_no, customer_id AS id FROM customers
    UNION ALL BY NAME
    SELECT 'order_header' AS source_name, line_no, sales_order_id AS id, order_date, customer_id,
           total_due
    FROM headers
    UNION ALL BY NAME
    SELECT 'order_detail' AS source_name, line_no, sales_order_id AS id,
           sales_order_detail_id AS line_id, order_qty, product_id, line_total
    FROM details
), winners AS (
    SELECT *, row_number() OVER (PARTITION BY source_name ORDER BY appearance) AS surrogate
    FROM (
        SELECT *, min((drop_date IS NOT NULL, drop_date, line_no)) OVER one AS appearance
        FROM versions WINDOW one AS (PARTITION BY source_name, id, line_id)
        QUALIFY row_number() OVER (one ORDER BY drop_date DESC NULLS LAST, line_no) = 1
    )
)
SELECT d.id AS sales_order_id, d.line_id AS sales_order_detail_id, p.surrogate AS product_key,
       c.surrogate AS customer_key, strftime(h.order_date, '%Y%m%d')::INTEGER AS date_key,
       d.order_qty, d.line_total, h.total_due, p.list_price
FROM winners d
JOIN winners h ON h.source_name = 'order_header' AND h.id = d.id
JOIN winners p ON p.source_name = 'product' AND p.id = d.product_id
JOIN winners c ON c.source_name = 'customer' AND c.id = h.customer_id
WHERE d.source_name = 'order_detail' AND h.order_date IS NOT NULL
