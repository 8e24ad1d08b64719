SELECT source_name, line_no, zone, key_id, key_line_id,
       if(keyed, first_line, NULL) AS kept_line_no,
       if(keyed, 'Duplicate key: ', 'NULL in key column(s): ') || key_names AS reason
FROM zoned WHERE zone != 'valid'
