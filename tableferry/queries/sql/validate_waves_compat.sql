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
        map_entries(operation_parameters) AS operation_parameters,
        map_entries(operation_metrics) AS operation_metrics)
    FROM source_history
), destination_commits AS (
    SELECT * EXCLUDE (commit_time) REPLACE (
        map_entries(operation_parameters) AS operation_parameters,
        map_entries(operation_metrics) AS operation_metrics)
    FROM destination_history
), checks AS (
    SELECT pair_id, wave_id,
        pair_id NOT IN (SELECT pair_id FROM both_sides GROUP BY ALL HAVING sum(s) <> sum(d))
            AS total_ok,
        lower(coalesce(group_column, 'date')) IN ('date', 'market', 'status', 'quantity')
            AND pair_id NOT IN (
                SELECT pair_id FROM group_counts WHERE s > 0 AND (s <> d OR group_key IS NULL))
            AS groups_ok,
        pair_id NOT IN (SELECT pair_id FROM (FROM source_commits EXCEPT FROM destination_commits))
            AS history_ok
    FROM transfer_specs
), turns AS (
    SELECT *, total_ok AND groups_ok AND history_ok AS ok,
        coalesce(bool_and(total_ok AND groups_ok AND history_ok) OVER (
            PARTITION BY wave_id ORDER BY pair_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS reached
    FROM checks
)
SELECT pair_id, wave_id,
    CASE WHEN NOT reached THEN 'not_run' WHEN ok THEN 'passed' ELSE 'failed' END AS status,
    if(reached, total_ok, NULL) AS total_ok, if(reached, groups_ok, NULL) AS groups_ok,
    if(reached, history_ok, NULL) AS history_ok
FROM turns
