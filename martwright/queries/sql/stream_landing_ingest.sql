SELECT drop_date, source_name, count(DISTINCT file_name) AS file_count,
       count(*) FILTER (outcome = 'staged') AS staged_rows,
       count(*) FILTER (outcome = 'rejected') AS rejected_lines,
       count(*) FILTER (outcome = 'blank') AS blank_lines
FROM landed GROUP BY ALL
