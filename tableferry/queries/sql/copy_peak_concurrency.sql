WITH taken AS (
    SELECT DISTINCT attempt_id, started_at, finished_at
    FROM copy_attempts
    WHERE finished_at > started_at
), starts AS (
    SELECT a.attempt_id, a.started_at, count(*) AS in_flight
    FROM taken a JOIN taken b ON b.started_at <= a.started_at AND a.started_at < b.finished_at
    GROUP BY ALL
)
SELECT date_trunc('hour', started_at) AS hour_start, count(*) AS n_started, max(in_flight) AS peak,
    first(started_at ORDER BY in_flight DESC, started_at) AS peak_at
FROM starts
GROUP BY hour_start
