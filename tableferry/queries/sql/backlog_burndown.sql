WITH files AS (
    SELECT s.length, s.mtime::DATE AS appeared, if(d.mtime >= s.mtime, d.mtime::DATE, NULL) AS landed
    FROM source_manifest s LEFT JOIN destination_manifest d USING (pair_id, rel_path)
), days AS (
    SELECT appeared AS day FROM files UNION SELECT landed FROM files
)
SELECT day, sum(if(appeared = day, length, 0))::BIGINT AS bytes_appeared,
    sum(if(landed = day, length, 0))::BIGINT AS bytes_landed,
    sum(if(landed <= day, 0, 1))::BIGINT AS backlog_files,
    sum(if(landed <= day, 0, length))::BIGINT AS backlog_bytes
FROM days JOIN files ON appeared <= day
GROUP BY day
