SELECT *, bool_and(state = 'OK') OVER (PARTITION BY drop_date) AS drop_ready
FROM (
    SELECT drop_date, source_name, count(DISTINCT file_name) AS file_count,
           count(line) AS line_count, coalesce(sum(strlen(line) + 1), 0)::BIGINT AS byte_count,
           CASE WHEN count(line) = 0 THEN 'MISSING' WHEN max(line) = '' THEN 'EMPTY' ELSE 'OK'
           END AS state
    FROM (SELECT DISTINCT drop_date,
                 unnest(['product', 'customer', 'order_header', 'order_detail']) AS source_name
          FROM landing_lines)
    LEFT JOIN landing_lines USING (drop_date, source_name)
    GROUP BY ALL
)
