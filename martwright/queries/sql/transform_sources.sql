SELECT 'product' AS dataset, count(*) AS row_count, NULL::DOUBLE AS total_sales FROM first_products
UNION ALL SELECT 'product_margin', count(*), NULL FROM first_products
UNION ALL SELECT 'customer', count(*), NULL FROM first_customers
UNION ALL
SELECT unnest(['sales', 'sales_by_product', 'sales_by_customer']),
       unnest([count(*), count(DISTINCT product_id), count(DISTINCT customer_id)]),
       $total(line_total)
FROM sales_lines
UNION ALL
SELECT unnest(['sales_by_date', 'sales_by_month', 'sales_by_year']),
       unnest([count(DISTINCT order_date::DATE), count(DISTINCT strftime(order_date, '%Y-%m')),
               count(DISTINCT year(order_date))]),
       $total(line_total)
FROM sales_lines WHERE order_date IS NOT NULL
UNION ALL
SELECT 'top10_products', count(*), $total(sold)
FROM (SELECT coalesce(sum(line_total), 0) AS sold FROM sales_lines GROUP BY product_id
      ORDER BY sold DESC LIMIT 10)
