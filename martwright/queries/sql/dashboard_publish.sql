SELECT 'sales_by_product' AS dataset, count(DISTINCT product_id) AS row_count,
       $total(line_total) AS total_sales
FROM sales_lines
UNION ALL
SELECT 'top10_products', count(*), $total(sold)
FROM (SELECT coalesce(sum(line_total), 0) AS sold FROM sales_lines GROUP BY product_id
      ORDER BY sold DESC LIMIT 10)
UNION ALL
SELECT 'sales_by_customer', count(*), $total(sold)
FROM (SELECT coalesce(sum(line_total), 0) AS sold FROM sales_lines GROUP BY customer_id
      ORDER BY sold DESC LIMIT 50)
UNION ALL
SELECT unnest(['sales_by_month', 'sales_by_year']),
       unnest([count(DISTINCT strftime(order_date, '%Y-%m')), count(DISTINCT year(order_date))]),
       $total(line_total)
FROM sales_lines WHERE order_date IS NOT NULL
UNION ALL
SELECT unnest(['product_by_color', 'list_price_dist', 'cost_vs_price']),
       unnest([count(DISTINCT color), count(*) FILTER (list_price > 0),
               count(*) FILTER (list_price > 0 AND name IS NOT NULL AND standard_cost IS NOT NULL)]),
       NULL
FROM products
UNION ALL VALUES ('data_quality_summary', 5, NULL), ('kpi_summary', 1, NULL)
