SELECT pair_id, time_bucket(INTERVAL 5 MINUTE, started_at) AS window_start,
    count(*) FILTER (status = 'copied') AS n_copied,
    count(*) FILTER (status = 'skipped') AS n_skipped,
    count(*) FILTER (status = 'failed') AS n_failed,
    count(*) - n_copied - n_skipped - n_failed AS n_other,
    sum(if(status = 'copied', length, 0))::BIGINT AS bytes_copied
FROM (SELECT DISTINCT * FROM copy_attempts)
GROUP BY pair_id, window_start
