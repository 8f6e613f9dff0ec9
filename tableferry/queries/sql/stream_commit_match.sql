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
), matched AS (
    SELECT pair_id, version, true AS alike FROM (FROM source_commits INTERSECT FROM destination_commits)
), versions AS (
    SELECT pair_id, version, s.commit_time AS source_time, d.commit_time AS destination_time
    FROM source_history s FULL JOIN destination_history d USING (pair_id, version)
)
SELECT pair_id, version,
    CASE WHEN destination_time IS NULL THEN 'pending' WHEN source_time IS NULL THEN 'destination_only'
        WHEN alike THEN 'matched' ELSE 'different' END AS state,
    source_time, destination_time,
    (epoch_us(destination_time) - epoch_us(source_time)) / 1e6 AS delay_seconds
FROM versions LEFT JOIN matched USING (pair_id, version)
