SELECT entity, unnest(['source', 'valid', 'operational', 'star']) AS layer, unnest(n) AS row_count,
       unnest([0, n[1] - n[2], n[2] - n[3], n[3] - n[4]]) AS lost_rows,
       unnest(n) = n[1] AS matches_source
FROM (
    SELECT source_name AS entity, [total_records, valid_records] || if(
        source_name = 'order_detail',
        [(SELECT count(*) FROM loaded_details), (SELECT count(*) FROM facts)],
        [valid_records, valid_records]) AS n
    FROM source_counts WHERE source_name != 'order_header'
)
