SELECT *, count(*) OVER (PARTITION BY cdc_status) AS status_count FROM product_changes
