WITH both_sides AS (
    SELECT *, 1 AS s, 0 AS d FROM source_rows
    UNION ALL
    SELECT *, 0, 1 FROM destination_rows
), days AS (
    SELECT pair_id, date, sum(s) AS s, sum(d) AS d FROM both_sides WHERE date IS NOT NULL GROUP BY ALL
), bad AS (
    SELECT *,
        (SELECT max(date) FROM days g WHERE g.pair_id = b.pair_id AND g.s = g.d AND g.date < b.date)
            AS last_good
    FROM days b
    WHERE s <> d
)
SELECT pair_id, min(date) AS first_date, max(date) AS last_date, count(*) AS bad_days,
    sum(s)::BIGINT AS rows_to_copy, sum(d)::BIGINT AS rows_to_replace
FROM bad
GROUP BY pair_id, last_good
