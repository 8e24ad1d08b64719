WITH repeats AS (
    SELECT *, count(*) OVER (PARTITION BY source_name, first_line) AS copies
    FROM zoned WHERE keyed QUALIFY copies > 1
), varying AS (
    SELECT r.source_name, key_id, key_line_id, first_line, copies, f.column_name, position
    FROM repeats r JOIN source_fields f USING (source_name)
    LEFT JOIN source_cells c ON (c.source_name, c.column_name, c.line_no::BIGINT)
                              = (r.source_name, f.column_name, r.line_no)
    GROUP BY ALL HAVING count(DISTINCT [cell]) > 1
)
SELECT source_name, key_id, key_line_id, first_line AS kept_line_no, copies,
       string_agg(column_name, ',' ORDER BY position) AS differing_fields
FROM varying GROUP BY ALL
