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
), unmatched AS (
    SELECT 'source_only' AS side, * FROM (FROM source_commits EXCEPT FROM destination_commits)
    UNION ALL
    SELECT 'destination_only', * FROM (FROM destination_commits EXCEPT FROM source_commits)
)
SELECT pair_id, side, version, operation,
    CASE WHEN operation_parameters IS NOT NULL THEN coalesce(array_to_string(
        [concat_ws('=', e.key, e.value) FOR e IN operation_parameters], ','), '') END AS parameters,
    CASE WHEN operation_metrics IS NOT NULL THEN coalesce(array_to_string(
        [concat_ws('=', e.key, e.value) FOR e IN operation_metrics], ','), '') END AS metrics
FROM unmatched
