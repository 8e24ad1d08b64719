SELECT run_id, $time(opened) AS started_at,
       CASE WHEN closing IS NULL THEN 'UNFINISHED' WHEN closing LIKE '%SUCCESS%' THEN 'SUCCESS'
            ELSE 'FAILED' END AS status,
       try_cast(regexp_extract(closing, 'Duration: ([0-9.]+)s', 1) AS DOUBLE) AS duration_sec
FROM (
    SELECT regexp_extract(split_part(line, 'Run ID: ', 2), '^[A-Z0-9]*') AS run_id,
           arg_min(line[2:20], line_no) FILTER (line LIKE '%PIPELINE START%') AS opened,
           arg_min(line, line_no) FILTER (line LIKE '%Status:%' AND line LIKE '%Duration:%') AS closing
    FROM run_log GROUP BY ALL
) WHERE run_id != '' AND (opened IS NOT NULL OR closing IS NOT NULL)
