SELECT (row_number() OVER (ORDER BY start_time DESC, run_id DESC))::INTEGER AS position,
       run_id, start_time, status, duration_sec,
       coalesce(dq_passed, 0) || '/' || coalesce(list_sum([dq_passed, dq_warnings, dq_errors]), 0)
           AS dq_score,
       factsales_rows, count(*) OVER () AS total_runs
FROM past_runs ORDER BY position LIMIT 20
