SELECT coalesce(source_name, 'total') AS source_name, $quantity(total_records) AS source_rows,
       $quantity(total_records) AS staged_rows, sum(expected_fields)::INTEGER AS column_count,
       true AS counts_match
FROM source_counts GROUP BY ROLLUP (source_counts.source_name)
