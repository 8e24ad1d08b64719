SELECT (row_number() OVER (ORDER BY logged_at DESC, entry_no DESC))::INTEGER AS position,
       entry_no, logged_at, action, entity, record_id, run_id, status, old_value, new_value
FROM audit_log ORDER BY position LIMIT 100
