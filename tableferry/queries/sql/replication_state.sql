WITH source_commits AS (
    SELECT * EXCLUDE (commit_time) REPLACE (
        list_sort(map_entries(operation_parameters)) AS operation_parameters,
        list_sort(map_entries(operation_metrics)) AS operation_metrics)
    FROM source_history
), destination_commits AS (
    SELECT * EXCLUDE (commit_time) REPLACE (
        list_sort(map_entries(operation_parameters)) AS operation_parameters,
        list_sort(map_entries(operation_metrics)) AS operation_metrics)
    FROM destination_history
), heads AS (
    FROM (SELECT pair_id, max(version) AS source_version FROM source_history GROUP BY ALL)
    FULL JOIN (
        SELECT pair_id, max(version) AS destination_version FROM destination_history GROUP BY ALL
    ) USING (pair_id)
), forks AS (
    SELECT pair_id, min(version) AS fork_version
    FROM (FROM source_commits EXCEPT FROM destination_commits)
    SEMI JOIN destination_history USING (pair_id, version)
    GROUP BY ALL
), waiting AS (
    SELECT pair_id, count(*) AS n, min(commit_time) AS behind_since
    FROM source_history JOIN heads USING (pair_id)
    WHERE coalesce(version > destination_version, true)
    GROUP BY ALL
)
SELECT pair_id,
    CASE WHEN destination_version IS NULL THEN 'not_started'
        WHEN fork_version IS NOT NULL THEN 'forked'
        WHEN n > 0 THEN 'behind'
        WHEN source_version IS NULL OR destination_version > source_version THEN 'ahead'
        ELSE 'level' END AS state,
    source_version, destination_version, fork_version, coalesce(n, 0) AS commits_behind, behind_since
FROM heads LEFT JOIN forks USING (pair_id) LEFT JOIN waiting USING (pair_id)
