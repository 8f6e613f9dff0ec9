WITH attempts AS (
    SELECT *,
        CASE WHEN row_number() OVER (
                PARTITION BY pair_id, run_id, rel_path ORDER BY started_at DESC, attempt_id DESC) > 1
            THEN 'retried' WHEN status IN ('copied', 'skipped') THEN status ELSE 'failed'
        END AS outcome
    FROM (SELECT DISTINCT * FROM copy_attempts)
)
SELECT pair_id, run_id,
    count(*) FILTER (outcome = 'copied') AS files_copied,
    count(*) FILTER (outcome = 'skipped') AS files_skipped,
    count(*) FILTER (outcome = 'failed') AS files_failed,
    sum(if(outcome = 'copied', length, 0))::BIGINT AS bytes_copied,
    sum(if(outcome = 'skipped', length, 0))::BIGINT AS bytes_skipped,
    sum(if(outcome = 'failed', length, 0))::BIGINT AS bytes_failed,
    count(*) FILTER (outcome = 'retried') AS retries,
    (epoch_us(greatest(max(started_at), max(finished_at))) - epoch_us(min(started_at))) / 6e7
        AS elapsed_minutes,
    CASE WHEN files_failed = 0 THEN 'Completed' WHEN files_copied + files_skipped = 0 THEN 'Failed'
        ELSE 'CompletedWithErrors' END AS final_status
FROM attempts
GROUP BY pair_id, run_id
