SELECT sales_order_id,
       CASE WHEN count(d.line_no) = 0 THEN 'NO_LINES'
            WHEN sub_total IS NULL OR bool_or(line_total IS NULL) THEN 'UNREADABLE'
            WHEN abs(sub_total - sum(line_total)) > 0.01 THEN 'MISMATCH' END AS finding,
       count(d.line_no) AS line_count, sub_total, $total(line_total) AS lines_total,
       (sub_total - coalesce(sum(line_total), 0))::DOUBLE AS difference
FROM headers LEFT JOIN details d USING (sales_order_id)
GROUP BY sales_order_id, sub_total HAVING finding IS NOT NULL
