SELECT rule_id, source_name, rule_type, threshold, severity,
       CASE WHEN NOT is_known THEN -1
            WHEN rule_type LIKE '%RATIO%' THEN coalesce(round(measured::DECIMAL(18, 14), 6), -1)
            WHEN rule_type = 'TOTAL_SALES_MIN' THEN coalesce(round(summed, 2), 0)::DOUBLE
            ELSE coalesce(measured, 0) END AS actual_value,
       passed, if(passed, 'PASS', 'FAIL-' || severity) AS status,
       CASE WHEN source_name NOT IN (SELECT source_name FROM layouts)
                THEN 'Unknown source ' || source_name
            WHEN NOT is_known THEN 'Unknown rule type ' || rule_type
            WHEN measured IS NULL THEN concat('The source has no column ''', column_name, '''')
            WHEN rule_type = 'COLUMN_EXISTS' THEN 'The source has column ''' || column_name || ''''
            ELSE printf('Found %.15g, expected %s %.15g', actual_value,
                        if(rule_type LIKE '%MIN', 'at least', 'at most'), threshold)
       END AS message
FROM judged_rules
