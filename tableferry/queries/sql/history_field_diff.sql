WITH shared AS (
    SELECT 'source' AS side, * FROM source_history SEMI JOIN destination_history USING (pair_id, version)
    UNION ALL
    SELECT 'destination', * FROM destination_history SEMI JOIN source_history USING (pair_id, version)
), cells AS (
    SELECT side, pair_id, version,
        unnest(['operation', 'read_version', 'isolation_level', 'is_blind_append',
            'user_metadata', 'engine_info']) AS field,
        NULL::VARCHAR AS map_key,
        unnest([operation, read_version::VARCHAR, isolation_level, is_blind_append::VARCHAR,
            user_metadata, engine_info]) AS value
    FROM shared
    UNION ALL
    SELECT side, pair_id, version, 'operation_parameters',
        unnest(map_keys(operation_parameters)), unnest(map_values(operation_parameters))
    FROM shared
    UNION ALL
    SELECT side, pair_id, version, 'operation_metrics',
        unnest(map_keys(operation_metrics)), unnest(map_values(operation_metrics))
    FROM shared
)
SELECT pair_id, version, field, map_key,
    if(count(*) = 2, 'changed', min(side) || '_only') AS change,
    min(value) FILTER (side = 'source') AS source_value,
    min(value) FILTER (side = 'destination') AS destination_value
FROM cells
GROUP BY pair_id, version, field, map_key
HAVING count(*) = 1 OR source_value IS DISTINCT FROM destination_value
