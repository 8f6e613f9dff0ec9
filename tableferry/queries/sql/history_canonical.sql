WITH commits AS (
    SELECT * REPLACE (
        list_sort(map_entries(operation_parameters)) AS operation_parameters,
        list_sort(map_entries(operation_metrics)) AS operation_metrics)
    FROM source_history
)
SELECT pair_id, version, operation,
    operation_parameters,
    [e.key FOR e IN operation_parameters] AS parameter_keys,
    [e.value FOR e IN operation_parameters] AS parameter_values,
    operation_metrics,
    [e.key FOR e IN operation_metrics] AS metric_keys,
    [e.value FOR e IN operation_metrics] AS metric_values,
    read_version, isolation_level, is_blind_append, user_metadata, engine_info
FROM commits
