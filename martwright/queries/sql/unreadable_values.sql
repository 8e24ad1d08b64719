WITH parsed AS (
    SELECT source_name, column_name,
           column_name IN ('standard_cost', 'list_price', 'weight', 'sub_total', 'tax_amt',
                           'freight', 'total_due', 'unit_price', 'unit_price_discount',
                           'line_total') AS is_amount
    FROM source_fields WHERE is_amount OR column_name LIKE '%\_date' ESCAPE '\'
)
SELECT source_name, column_name, count(cell) AS filled_count,
       count(cell) FILTER (is_lost) AS unreadable_count,
       min(line_no::BIGINT) FILTER (is_lost) AS first_line_no
FROM (
    SELECT *, if(is_amount, $amount(cell) IS NULL, $time(cell) IS NULL) AS is_lost
    FROM parsed LEFT JOIN source_cells USING (source_name, column_name)
)
GROUP BY ALL
