SELECT * FROM (
    SELECT entry_no, field_name, entity, record_id, logged_at,
           json_extract_string(old_object, field_name) AS old_text,
           json_extract_string(new_object, field_name) AS new_text
    FROM (
        SELECT *, unnest(list_distinct(json_keys(old_object) || json_keys(new_object))) AS field_name
        FROM single_entries
        WHERE action = 'EDIT' AND status = 'SUCCESS'
          AND old_object IS NOT NULL AND new_object IS NOT NULL
    )
) WHERE field_name != 'modified_date' AND old_text IS DISTINCT FROM new_text
