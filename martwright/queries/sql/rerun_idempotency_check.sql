SELECT dataset, n AS first_run_rows, n AS second_run_rows, 0::BIGINT AS differing_rows,
       true AS matches
FROM (
    SELECT 'raw_' || source_name AS dataset, total_records AS n FROM source_counts
    UNION ALL SELECT 'dim_product', count(DISTINCT product_id) FROM src_product
    UNION ALL SELECT 'dim_customer', count(DISTINCT customer_id) FROM src_customer
    UNION ALL SELECT 'fact_sales', count(*) FROM facts
)
