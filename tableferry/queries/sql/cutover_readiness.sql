WITH both_sides AS (
    SELECT *, 1 AS s, 0 AS d FROM source_rows
    UNION ALL
    SELECT *, 0, 1 FROM destination_rows
), source_commits AS (
    SELECT * EXCLUDE (commit_time) REPLACE (
        list_sort(map_entries(operation_parameters)) AS operation_parameters,
        list_sort(map_entries(operation_metrics)) AS operation_metrics)
    FROM source_history
), destination_commits AS (
    SELECT * EXCLUDE (commit_time) REPLACE (
        list_sort(map_entries(operation_parameters)) AS operation_parameters,
        list_sort(map_entries(operation_metrics)) AS operation_metrics)
    FROM destination_history
), due AS (
    SELECT pair_id, sum(s.length) AS bytes
    FROM source_manifest s LEFT JOIN destination_manifest d USING (pair_id, rel_path)
    WHERE d.mtime IS NULL OR d.mtime < s.mtime OR d.length <> s.length
    GROUP BY ALL
), pairs AS (
    SELECT wave_id, pair_id, bytes,
        pair_id IN (SELECT pair_id FROM both_sides GROUP BY ALL HAVING sum(s) <> sum(d)) AS row_gap,
        pair_id IN (SELECT pair_id FROM (FROM source_commits EXCEPT FROM destination_commits))
            AS history_gap
    FROM transfer_specs LEFT JOIN due USING (pair_id)
), judged AS (
    SELECT *, bytes IS NULL AND NOT row_gap AND NOT history_gap AS is_ready FROM pairs
)
SELECT wave_id, count(*) AS n_pairs, count(bytes) AS pairs_with_due_files,
    coalesce(sum(bytes), 0)::BIGINT AS due_bytes, count(*) FILTER (row_gap) AS pairs_with_row_gap,
    count(*) FILTER (history_gap) AS pairs_with_history_gap,
    count(*) FILTER (is_ready) AS ready_pairs, min(pair_id) FILTER (NOT is_ready) AS first_blocker,
    bool_and(is_ready) AS ready
FROM judged
GROUP BY wave_id
