WITH both_sides AS (
    SELECT *, 1 AS s, 0 AS d FROM source_rows
    UNION ALL
    SELECT *, 0, 1 FROM destination_rows
), grouped AS (
    SELECT r.*,
        CASE lower(coalesce(group_column, 'date'))
            WHEN 'date' THEN date::VARCHAR WHEN 'market' THEN market
            WHEN 'status' THEN status ELSE quantity::VARCHAR
        END AS group_key
    FROM both_sides r JOIN transfer_specs USING (pair_id)
    WHERE lower(coalesce(group_column, 'date')) IN ('date', 'market', 'status', 'quantity')
), group_counts AS (
    SELECT pair_id, group_key, sum(s)::BIGINT AS s, sum(d)::BIGINT AS d FROM grouped GROUP BY ALL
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
), tallies AS (
    SELECT pair_id, 'total_rows' AS check_name, s, d, s - d AS diff FROM both_sides
    UNION ALL
    SELECT pair_id, 'rows_per_group', sign(s), sign(d), (s <> d)::INT FROM group_counts
    UNION ALL
    SELECT pair_id, 'history', 1, 0, 0 FROM source_commits
    UNION ALL
    SELECT pair_id, 'history', 0, 1, 0 FROM destination_commits
    UNION ALL
    SELECT pair_id, 'history', 0, 0, 1 FROM (FROM source_commits EXCEPT FROM destination_commits)
), wanted AS (
    SELECT pair_id, unnest(['total_rows', 'rows_per_group', 'history']) AS check_name,
        lower(coalesce(group_column, 'date')) IN ('date', 'market', 'status', 'quantity') AS usable
    FROM transfer_specs
), checks AS (
    SELECT pair_id, check_name, CASE WHEN usable OR check_name <> 'rows_per_group' THEN 0 END AS zero,
        sum(s) AS s, sum(d) AS d, abs(sum(diff)) AS diff
    FROM wanted LEFT JOIN tallies USING (pair_id, check_name)
    GROUP BY ALL
), report AS (
    SELECT pair_id, check_name, coalesce(s, zero)::BIGINT AS n_source,
        coalesce(d, zero)::BIGINT AS n_destination, coalesce(diff, zero)::BIGINT AS n_diff,
        coalesce(diff, zero, 1) = 0 AS passed
    FROM checks
)
SELECT pair_id, t.n_diff AS total_rows_diff, g.n_diff AS rows_per_group_diff,
    h.n_diff AS history_diff,
    concat_ws(',', if(t.passed, NULL, t.check_name), if(g.passed, NULL, g.check_name),
        if(h.passed, NULL, h.check_name)) AS failed_checks,
    t.passed AND g.passed AND h.passed AS passed
FROM report t JOIN report g USING (pair_id) JOIN report h USING (pair_id)
WHERE t.check_name = 'total_rows' AND g.check_name = 'rows_per_group' AND h.check_name = 'history'
