WITH loaded AS (
    SELECT product_id, $trim(p.name) AS name, $trim(p.product_number) AS product_number,
           $color(p.color) AS color, $amount(p.standard_cost) AS standard_cost,
           $amount(p.list_price) AS list_price, $time(p.modified_date) AS modified_date
    FROM src_product p WHERE product_id IS NOT NULL AND $time(p.modified_date) > '2024-01-01'
    QUALIFY line_no = min(line_no) OVER (PARTITION BY product_id)
)
SELECT *, 'updated' AS origin FROM loaded SEMI JOIN product_snapshot USING (product_id)
UNION ALL SELECT *, 'inserted' FROM loaded ANTI JOIN product_snapshot USING (product_id)
UNION ALL SELECT *, 'kept' FROM product_snapshot ANTI JOIN loaded USING (product_id)
