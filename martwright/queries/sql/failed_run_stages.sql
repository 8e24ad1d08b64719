SELECT coalesce(stages_completed[-1], 'none') AS last_stage, count(*) AS failed_runs,
       count(*) FILTER (dq_status = 'FAIL') AS gate_halts, $total(duration_sec) AS lost_seconds,
       max(start_time) AS latest_start
FROM past_runs WHERE status = 'FAILED' GROUP BY ALL
