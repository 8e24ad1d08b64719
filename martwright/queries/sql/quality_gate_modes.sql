WITH gate AS (
    SELECT unnest(['strict', 'soft']) AS mode, count(*) FILTER (passed) AS dq_passed,
           count(*) FILTER (NOT passed AND severity != 'ERROR') AS dq_warnings,
           count(*) FILTER (NOT passed AND severity = 'ERROR') AS dq_errors
    FROM judged_rules
)
SELECT mode, if(halted, 'FAILED', 'SUCCESS') AS status,
       if(dq_errors > 0, 'FAIL', 'PASS') AS dq_status, dq_passed, dq_warnings, dq_errors,
       if(halted, (SELECT count(*) FROM product_snapshot), (SELECT count(*) FROM first_products))
           AS published_products,
       if(halted, 0, (SELECT count(*) FROM facts)) AS published_facts
FROM (SELECT *, mode = 'strict' AND dq_errors > 0 AS halted FROM gate)
