SELECT count(*) AS total_runs, count(*) FILTER (status = 'SUCCESS') AS successes,
       count(*) FILTER (status = 'FAILED') AS failures,
       avg(duration_sec) FILTER (status = 'SUCCESS') AS avg_duration_sec,
       min(duration_sec) FILTER (status = 'SUCCESS') AS min_duration_sec,
       max(duration_sec) FILTER (status = 'SUCCESS') AS max_duration_sec
FROM past_runs
