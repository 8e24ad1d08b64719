SELECT 'Valid Records' AS category,
       $quantity(valid_records) + (SELECT count(*) FROM sales_lines) AS record_count
FROM source_counts WHERE source_name IN ('product', 'customer')
UNION ALL SELECT 'Invalid (Null Key)', $quantity(invalid_records) FROM source_counts
UNION ALL SELECT 'Duplicates', $quantity(duplicate_records) FROM source_counts
UNION ALL SELECT 'Outliers (Product)', count(*) FROM outliers WHERE source_name = 'product'
UNION ALL SELECT 'Outliers (Detail)', count(*) FROM outliers WHERE source_name = 'order_detail'
