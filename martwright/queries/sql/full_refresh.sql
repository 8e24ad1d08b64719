SELECT *, fact_rows = detail_records AS counts_match, 'SUCCESS' AS status
FROM (
    SELECT max(total_records) FILTER (source_name = 'product') AS product_records,
           max(total_records) FILTER (source_name = 'customer') AS customer_records,
           max(total_records) FILTER (source_name = 'order_header') AS header_records,
           max(total_records) FILTER (source_name = 'order_detail') AS detail_records,
           $quantity(valid_records) AS valid_records,
           $quantity(invalid_records) AS invalid_records,
           $quantity(duplicate_records) AS duplicate_records,
           $quantity(outlier_records) AS outlier_records,
           (SELECT count(*) FROM facts) AS fact_rows,
           (SELECT $total(line_total) FROM facts) AS total_sales
    FROM source_counts
)
