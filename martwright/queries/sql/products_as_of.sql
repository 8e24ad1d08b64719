SELECT * FROM product_versions
WHERE valid_from <= '2025-01-01' AND (is_current OR valid_to > '2025-01-01')
