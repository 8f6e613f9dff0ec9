WITH failures AS (
    SELECT *, started_at - lag(started_at) OVER (PARTITION BY pair_id ORDER BY started_at) AS pause
    FROM (SELECT DISTINCT * FROM copy_attempts WHERE status = 'failed')
), numbered AS (
    SELECT *,
        sum(if(pause > INTERVAL 10 MINUTE, 1, 0)) OVER (PARTITION BY pair_id ORDER BY started_at)
            AS burst
    FROM failures
), ranked AS (
    SELECT *, count(error_code) OVER (PARTITION BY pair_id, burst, error_code) AS frequency
    FROM numbered
)
SELECT pair_id, min(started_at) AS first_failure, max(started_at) AS last_failure,
    count(*) AS n_failures, count(DISTINCT rel_path) AS n_files,
    first(error_code ORDER BY frequency DESC, error_code) AS main_error_code
FROM ranked
GROUP BY pair_id, burst
HAVING count(*) >= 3
