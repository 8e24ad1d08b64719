SELECT row_number() OVER (ORDER BY line_no) AS fact_id, product_key, customer_key,
       strftime(order_date, '%Y%m%d')::INTEGER AS date_key, sales_order_id, sales_order_detail_id,
       order_qty, unit_price, unit_price_discount, line_total, sub_total, tax_amt, freight,
       total_due, online_order_flag, territory_id
FROM facts
JOIN (SELECT product_id, row_number() OVER (ORDER BY line_no) AS product_key FROM first_products)
    USING (product_id)
JOIN (SELECT customer_id, row_number() OVER (ORDER BY line_no) AS customer_key FROM first_customers)
    USING (customer_id)
