WITH numbers AS (
    SELECT 'product' AS source_name,
           ['safety_stock_level', 'reorder_point', 'standard_cost', 'list_price',
            'days_to_manufacture'] AS names,
           [safety_stock_level, reorder_point, $amount(standard_cost), $amount(list_price),
            days_to_manufacture] AS cells
    FROM (VALUES (1)) LEFT JOIN src_product ON true
    UNION ALL
    SELECT 'order_detail', ['order_qty', 'unit_price', 'line_total'],
           [order_qty, $amount(unit_price), $amount(line_total)]
    FROM (VALUES (1)) LEFT JOIN src_order_detail ON true
)
SELECT source_name, column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS stddev,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM (SELECT source_name, unnest(names) AS column_name, unnest(cells)::DOUBLE AS x FROM numbers)
GROUP BY ALL
