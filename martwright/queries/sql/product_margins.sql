SELECT product_id, name, color, list_price, standard_cost,
       (list_price::DECIMAL(20, 4) - standard_cost)::DOUBLE AS margin,
       coalesce(list_price > 0, false) AS is_priced,
       is_priced AND name IS NOT NULL AND standard_cost IS NOT NULL AS is_comparable,
       row_number() OVER (ORDER BY list_price DESC NULLS LAST, product_id) AS price_rank
FROM products
