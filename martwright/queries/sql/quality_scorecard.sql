SELECT source_name, count(*) AS rule_count, count(*) FILTER (passed) AS passed_rules,
       count(*) FILTER (NOT passed AND severity != 'ERROR') AS warnings,
       count(*) FILTER (NOT passed AND severity = 'ERROR') AS errors, errors > 0 AS halts_load
FROM judged_rules GROUP BY source_name
