SELECT product_id, name, product_number, color, standard_cost, list_price, modified_date, cdc_status
FROM products JOIN product_changes USING (product_id) WHERE cdc_status IN ('NEW', 'UPDATED')
UNION ALL
SELECT t.*, cdc_status
FROM product_snapshot t JOIN product_changes USING (product_id) WHERE cdc_status = 'UNCHANGED'
