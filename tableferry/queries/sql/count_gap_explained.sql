WITH pending AS (
    SELECT pair_id, operation, map_from_entries([
        {key: e.key, value: e.value::BIGINT} FOR e IN list_filter(
            map_entries(operation_metrics), lambda e: regexp_full_match(e.value, '[0-9]{1,12}'))
    ]) AS metrics
    FROM source_history ANTI JOIN destination_history USING (pair_id, version)
), facts AS (
    SELECT pair_id, 0 AS gap, 1 AS commits,
        CASE WHEN operation IN ('WRITE', 'STREAMING UPDATE', 'CREATE TABLE AS SELECT')
                THEN coalesce(metrics['numOutputRows'], 0)
            WHEN operation = 'MERGE' THEN coalesce(metrics['numTargetRowsInserted'], 0)
                - coalesce(metrics['numTargetRowsDeleted'], 0)
            WHEN operation = 'DELETE' THEN -coalesce(metrics['numDeletedRows'], 0)
            ELSE 0 END AS net
    FROM pending
    UNION ALL SELECT pair_id, 1, 0, 0 FROM source_rows
    UNION ALL SELECT pair_id, -1, 0, 0 FROM destination_rows
    UNION ALL SELECT pair_id, 0, 0, 0 FROM destination_history
)
SELECT pair_id, sum(gap)::BIGINT AS row_gap, sum(commits)::BIGINT AS pending_commits,
    sum(net)::BIGINT AS pending_rows, row_gap - pending_rows AS unexplained_rows,
    CASE WHEN unexplained_rows <> 0 THEN 'unexplained' WHEN pending_commits > 0 THEN 'lag'
        ELSE 'level' END AS verdict
FROM facts
GROUP BY pair_id
