WITH spans AS (
    SELECT length, epoch_us(started_at) AS since,
        if(finished_at > started_at AND finished_at <= started_at + INTERVAL 24 HOUR,
            epoch_us(finished_at), epoch_us(started_at) + 1) AS until,
        epoch_us(date_trunc('minute', started_at)) AS first_minute
    FROM (SELECT DISTINCT * FROM copy_attempts WHERE status = 'copied')
), pieces AS (
    SELECT *, unnest(range(first_minute, until, 60000000)) AS minute FROM spans
)
SELECT make_timestamp(minute) AS minute_start, count(*) AS n_attempts,
    sum(length * ((least(until, minute + 60000000) - greatest(since, minute)) / (until - since)))
        AS bytes_moved,
    bytes_moved * 8 / 60 / 1e9 AS gbit_per_second
FROM pieces
GROUP BY minute
