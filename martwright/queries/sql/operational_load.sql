SELECT source_name AS table_name, valid_records AS candidate_rows,
       CASE source_name WHEN 'order_header' THEN (SELECT count(*) FROM loaded_headers)
                        WHEN 'order_detail' THEN (SELECT count(*) FROM loaded_details)
                        ELSE valid_records END AS loaded_rows,
       valid_records - CASE source_name
           WHEN 'order_header' THEN (SELECT count(*) FROM loaded_headers)
           WHEN 'order_detail' THEN (SELECT count(*) FROM loaded_details)
           ELSE valid_records END AS rejected_rows
FROM source_counts
