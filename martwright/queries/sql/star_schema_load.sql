SELECT 'dim_date' AS table_name, 2922::BIGINT AS row_count, 20190101::BIGINT AS min_key,
       20261231::BIGINT AS max_key, count(DISTINCT order_date::DATE) AS used_keys
FROM calendar_facts
UNION ALL
SELECT 'dim_product', count(*), min(1), nullif(count(*), 0),
       (SELECT count(DISTINCT product_id) FROM facts)
FROM first_products
UNION ALL
SELECT 'dim_customer', count(*), min(1), nullif(count(*), 0),
       (SELECT count(DISTINCT customer_id) FROM facts)
FROM first_customers
UNION ALL
SELECT 'fact_sales', count(*), min(1), nullif(count(*), 0), NULL FROM facts
