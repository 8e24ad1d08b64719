SELECT source_name, column_name, position,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'bigint'
       END AS data_type,
       filled AS non_null_count, total_records - filled AS null_count,
       ((2000 * null_count + total_records) // greatest(2 * total_records, 1)) / 10 AS null_pct
FROM field_counts
