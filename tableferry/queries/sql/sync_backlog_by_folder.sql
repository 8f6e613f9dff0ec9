WITH files AS (
    SELECT pair_id, '/' || rel_path AS path, s.length, s.mtime,
        coalesce(d.mtime < s.mtime, true) AS due
    FROM source_manifest s LEFT JOIN destination_manifest d USING (pair_id, rel_path)
), placed AS (
    SELECT *, unnest([path[:i] FOR i IN generate_series(1, length(path)) IF path[i] = '/']) AS folder
    FROM files
)
SELECT pair_id, folder, count(*) AS total_files, sum(length)::BIGINT AS total_bytes,
    count(*) FILTER (due) AS due_files, (sum(length) FILTER (due))::BIGINT AS due_bytes,
    min(mtime) FILTER (due) AS oldest_due
FROM placed
GROUP BY ALL
HAVING due_files > 0
