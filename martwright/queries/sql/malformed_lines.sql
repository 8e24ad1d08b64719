SELECT line_no, source_name, file_name, field_count::INTEGER AS field_count, expected_fields,
       CASE WHEN outcome = 'rejected' THEN 'TOO_MANY_FIELDS' WHEN keyless THEN 'UNREADABLE_KEY'
            ELSE 'TOO_FEW_FIELDS' END AS problem,
       CASE WHEN outcome = 'rejected' THEN 'rejected' WHEN keyless THEN 'quarantined'
            ELSE 'padded' END AS handling,
       line
FROM landed WHERE line != '' AND (keyless OR field_count != expected_fields)
