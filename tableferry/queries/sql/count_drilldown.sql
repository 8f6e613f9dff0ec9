WITH both_sides AS (
    SELECT *, 1 AS s, 0 AS d FROM source_rows
    UNION ALL
    SELECT *, 0, 1 FROM destination_rows
), days AS (
    SELECT pair_id, date, sum(s) AS s, sum(d) AS d FROM both_sides GROUP BY ALL
), periods AS (
    SELECT *, unnest(['table', 'year', 'month', 'day']) AS level,
        unnest(['all', strftime(date, '%Y'), strftime(date, '%Y-%m'),
            coalesce(date::VARCHAR, 'unknown')]) AS period
    FROM days
)
SELECT pair_id, level, period, sum(s)::BIGINT AS source_count, sum(d)::BIGINT AS destination_count,
    sum(abs(s - d))::BIGINT AS gross_gap, count(*) FILTER (s <> d) AS days_differing
FROM periods
WHERE period IS NOT NULL
GROUP BY ALL
HAVING days_differing > 0
