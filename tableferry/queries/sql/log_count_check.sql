WITH heads AS (
    SELECT pair_id, max(version) AS copied_version FROM destination_history GROUP BY ALL
), reached AS (
    SELECT pair_id, action, json_extract(try_cast(stats AS JSON), '$.numRecords')::VARCHAR AS member
    FROM file_actions JOIN heads USING (pair_id)
    WHERE version <= copied_version
    QUALIFY version = max(version) OVER (PARTITION BY pair_id, rel_path)
), files AS (
    SELECT pair_id, count(*) AS live, count(*) - count(n) AS unknown, sum(n) AS logged
    FROM (
        SELECT pair_id, CASE WHEN regexp_full_match(member, '[0-9]{1,12}') THEN member::BIGINT END AS n
        FROM reached
        WHERE action = 'add')
    GROUP BY pair_id
), stored AS (
    SELECT pair_id, count(*) AS n FROM destination_rows GROUP BY ALL
)
SELECT pair_id, copied_version, coalesce(live, 0) AS live_files,
    coalesce(unknown, 0) AS unknown_files, coalesce(logged, 0)::BIGINT AS logged_rows,
    coalesce(n, 0) AS destination_count,
    CASE WHEN destination_count < logged_rows THEN 'mismatch' WHEN unknown_files > 0 THEN 'unknown'
        WHEN destination_count = logged_rows THEN 'match' ELSE 'mismatch' END AS verdict
FROM heads LEFT JOIN files USING (pair_id) LEFT JOIN stored USING (pair_id)
