SELECT (SELECT count(*) FROM products) AS total_products,
       (SELECT count(*) FROM customers) AS total_customers,
       count(*) AS total_orders, round(coalesce(sum(sold), 0), 2)::DOUBLE AS total_sales,
       $quantity(qty) AS total_qty_sold,
       (SELECT $average(list_price) FROM products WHERE list_price > 0) AS avg_list_price,
       $average(sold) AS avg_order_value,
       (SELECT $quantity(invalid_records) FROM source_counts) AS invalid_records,
       (SELECT $quantity(duplicate_records) FROM source_counts) AS duplicate_records,
       (SELECT count(*) FROM outliers) AS outlier_records, 'SUCCESS' AS run_status
FROM (SELECT coalesce(sum(line_total), 0) AS sold, sum(order_qty) AS qty
      FROM sales_lines GROUP BY sales_order_id)
