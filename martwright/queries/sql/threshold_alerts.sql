SELECT source_name AS subject, 'invalid_ratio' AS metric,
       invalid_records / total_records AS actual_value, 0.005::DOUBLE AS threshold,
       invalid_records * 200 > total_records AS fired
FROM source_counts WHERE total_records > 0
UNION ALL
SELECT source_name, 'outlier_ratio', outlier_records / total_records, 0.2,
       outlier_records * 5 > total_records
FROM source_counts WHERE total_records > 0
UNION ALL
SELECT 'sales', 'total_sales', $total(line_total), 1000000, $total(line_total) < 1000000
FROM sales_lines
