WITH health AS (SELECT min(total_records) > 0 AS healthy FROM source_counts),
gate AS (
    SELECT (FROM health) AS healthy, count(*) FILTER (passed) AS dq_passed,
           count(*) FILTER (NOT passed AND severity != 'ERROR') AS dq_warnings,
           count(*) FILTER (NOT passed AND severity = 'ERROR') AS dq_errors
    FROM judged_rules WHERE rule_set = 'default' AND (FROM health)
)
SELECT if(healthy AND dq_errors = 0, 'SUCCESS', 'FAILED') AS status,
       CASE WHEN NOT healthy THEN 'health_check' WHEN dq_errors > 0 THEN 'data_quality'
       END AS failed_stage,
       CASE WHEN NOT healthy THEN 'NOT_RUN' WHEN dq_errors > 0 THEN 'FAIL' ELSE 'PASS'
       END AS dq_status,
       dq_passed, dq_warnings, dq_errors,
       if(healthy AND dq_errors = 0, (SELECT count(*) FROM facts), 0) AS fact_rows,
       if(healthy AND dq_errors = 0, (SELECT $total(line_total) FROM facts), 0) AS total_sales
FROM gate
