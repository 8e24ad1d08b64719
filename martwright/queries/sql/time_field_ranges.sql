SELECT source_name, column_name, count($time(cell)) AS readable_count,
       min($time(cell)) AS earliest, max($time(cell)) AS latest
FROM source_fields LEFT JOIN source_cells USING (source_name, column_name)
WHERE column_name LIKE '%date'
GROUP BY ALL
