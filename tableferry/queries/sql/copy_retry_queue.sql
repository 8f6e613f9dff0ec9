WITH streaks AS (
    SELECT *, row_number() OVER backwards AS from_end
    FROM (SELECT DISTINCT * FROM copy_attempts)
    WINDOW backwards AS (PARTITION BY pair_id, rel_path ORDER BY started_at DESC, attempt_id DESC)
    QUALIFY sum(if(status IN ('copied', 'skipped'), 1, 0)) OVER backwards = 0
)
SELECT pair_id, rel_path, count(*) AS bad_attempts, min(started_at) AS failing_since,
    min(run_id) FILTER (from_end = 1) AS last_run_id,
    min(error_code) FILTER (from_end = 1) AS last_error_code, min(m.length) AS source_length
FROM streaks LEFT JOIN source_manifest m USING (pair_id, rel_path)
GROUP BY pair_id, rel_path
