SELECT *, CASE WHEN 2 * record_count::HUGEINT < previous_count THEN 'DROP'
               WHEN record_count >= 10 * previous_count::HUGEINT THEN 'SURGE' END AS finding
FROM (
    SELECT *, lag(record_count) OVER (PARTITION BY source_name ORDER BY start_time, run_id)
               AS previous_count
    FROM (
        SELECT run_id, start_time,
               unnest(['product', 'customer', 'order_header', 'order_detail']) AS source_name,
               unnest([product_records, customer_records, header_records, detail_records])
                   AS record_count
        FROM past_runs WHERE status = 'SUCCESS'
    )
) WHERE previous_count > 0 AND finding IS NOT NULL
