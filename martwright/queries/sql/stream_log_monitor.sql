SELECT $time(logged)::DATE AS log_day, count(*) AS line_count,
       count(*) FILTER (level = 'WARNING') AS warning_lines,
       count(*) FILTER (level = 'ERROR') AS error_lines,
       count(*) FILTER (line LIKE '%PIPELINE START%') AS runs_started
FROM (
    SELECT DISTINCT line, line[2:20] AS logged,
           regexp_extract(line, '^\[\S{10} \S{8}\] \[([A-Z]+) *\]', 1) AS level
    FROM run_log
) WHERE level != '' AND log_day IS NOT NULL
GROUP BY ALL
