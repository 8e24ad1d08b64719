SELECT * EXCLUDE (line_no),
       coalesce(list_price, 0) < 0 OR coalesce(standard_cost, 0) < 0 AS is_invalid_price
FROM products
