SELECT color, count(*) AS product_count FROM products GROUP BY color
