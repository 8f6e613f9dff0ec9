WITH logs AS (
    SELECT log_name, regexp_split_to_array(content, '[\r\n]') AS lines,
        CASE WHEN regexp_full_match(right(log_name, 24), '-\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d\.log')
            THEN try_strptime(right(log_name, 23), '%Y-%m-%d_%H-%M-%S.log') END AS started_at
    FROM run_logs
), parsed AS (
    SELECT *,
        trim([regexp_extract(l, 'Final Job Status:(.*)', 1)
            FOR l IN lines IF contains(l, 'Final Job Status:')][-1], ' ') AS status,
        trim([regexp_extract(l, 'Elapsed Time \(Minutes\):(.*)', 1)
            FOR l IN lines IF contains(l, 'Elapsed Time (Minutes):')][-1], ' ') AS elapsed
    FROM logs
)
SELECT log_name,
    (SELECT min(pair_id) FROM transfer_specs
     WHERE started_at IS NOT NULL
         AND left(log_name, -24) = 'logs-' || src_container || '-' || replace(src_path, '/', '_'))
        AS pair_id,
    started_at, nullif(status, '') AS final_status,
    CASE WHEN regexp_full_match(elapsed, '[0-9]+(\.[0-9]+)?') THEN elapsed::DOUBLE END
        AS elapsed_minutes,
    len([l FOR l IN lines IF starts_with(l, 'ERROR:')]) AS error_lines
FROM parsed
