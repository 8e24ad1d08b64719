SELECT source_name, line_no, unnest(names) AS column_name, violation
FROM (
    SELECT source_name, line_no, unnest(['NOT_NULL', 'TOO_LONG']) AS violation,
           list_distinct(unnest([missing, overlong])) AS names
    FROM (
        SELECT 'product' AS source_name, line_no,
               [if(name IS NULL, 'name', NULL), if(product_number IS NULL, 'product_number', NULL),
                if(make_flag IS NULL, 'make_flag', NULL),
                if(finished_goods_flag IS NULL, 'finished_goods_flag', NULL),
                if(sell_start_date IS NULL, 'sell_start_date', NULL),
                if(modified_date IS NULL, 'modified_date', NULL)] AS missing,
               [if(length(name) > 200, 'name', NULL),
                if(length(product_number) > 50, 'product_number', NULL),
                if(length(color) > 50, 'color', NULL),
                if(length(size) > 10, 'size', NULL)] AS overlong
        FROM products
        UNION ALL
        SELECT 'customer', line_no,
               [if(account_number IS NULL, 'account_number', NULL),
                if(modified_date IS NULL, 'modified_date', NULL)],
               [if(length(account_number) > 20, 'account_number', NULL)]
        FROM customers
        UNION ALL
        SELECT 'order_header', line_no,
               [if(order_date IS NULL, 'order_date', NULL),
                if(customer_id IS NULL, 'customer_id', NULL),
                if(sub_total IS NULL, 'sub_total', NULL), if(tax_amt IS NULL, 'tax_amt', NULL),
                if(freight IS NULL, 'freight', NULL), if(total_due IS NULL, 'total_due', NULL)],
               [if(length($trim(sales_order_number)) > 25, 'sales_order_number', NULL),
                if(length($trim(purchase_order_number)) > 25, 'purchase_order_number', NULL),
                if(length($trim(account_number)) > 20, 'account_number', NULL)]
        FROM headers
        UNION ALL
        SELECT 'order_detail', line_no,
               [if(order_qty IS NULL, 'order_qty', NULL),
                if(product_id IS NULL, 'product_id', NULL),
                if(unit_price IS NULL, 'unit_price', NULL),
                if(unit_price_discount IS NULL, 'unit_price_discount', NULL),
                if(line_total IS NULL, 'line_total', NULL)],
               [if(length($trim(carrier_tracking_number)) > 25, 'carrier_tracking_number', NULL)]
        FROM details
    )
)
