SELECT row_number() OVER (ORDER BY line_no) AS customer_key, customer_id, account_number,
       territory_id, store_id
FROM customers
