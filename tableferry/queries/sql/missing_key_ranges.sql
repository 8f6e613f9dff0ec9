WITH both_sides AS (
    SELECT *, 1 AS s, 0 AS d FROM source_rows
    UNION ALL
    SELECT *, 0, 1 FROM destination_rows
), ids AS (
    SELECT pair_id, record_id, sum(s) AS n, sum(d) > 0 AS copied
    FROM both_sides
    WHERE record_id IS NOT NULL
    GROUP BY pair_id, record_id
    HAVING sum(s) > 0
), runs AS (
    SELECT *, sum(copied::INT) OVER (PARTITION BY pair_id ORDER BY record_id) AS run FROM ids
)
SELECT pair_id, min(record_id) AS first_record_id, max(record_id) AS last_record_id,
    count(*) AS n_keys, sum(n)::BIGINT AS n_rows
FROM runs
WHERE NOT copied
GROUP BY pair_id, run
