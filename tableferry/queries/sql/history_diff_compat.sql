WITH source_commits AS (
    SELECT * EXCLUDE (commit_time) REPLACE (
        map_entries(operation_parameters) AS operation_parameters,
        map_entries(operation_metrics) AS operation_metrics)
    FROM source_history
), destination_commits AS (
    SELECT * EXCLUDE (commit_time) REPLACE (
        map_entries(operation_parameters) AS operation_parameters,
        map_entries(operation_metrics) AS operation_metrics)
    FROM destination_history
)
SELECT pair_id, version, operation,
    CASE WHEN operation_parameters IS NOT NULL THEN coalesce(array_to_string(
        [concat_ws('=', e.key, e.value) FOR e IN operation_parameters], ','), '') END AS parameters,
    CASE WHEN operation_metrics IS NOT NULL THEN coalesce(array_to_string(
        [concat_ws('=', e.key, e.value) FOR e IN operation_metrics], ','), '') END AS metrics
FROM (FROM source_commits EXCEPT FROM destination_commits)
