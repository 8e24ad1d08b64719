SELECT source_name, true AS schema_passed, * EXCLUDE (source_name, expected_fields)
FROM source_counts
