WITH found AS (
    SELECT pair_id, version, commit_time AS as_of,
        (SELECT max(version) FROM source_history h
         WHERE h.pair_id = s.pair_id AND h.commit_time <= s.commit_time) AS source_version,
        (SELECT max(version) FROM destination_history h
         WHERE h.pair_id = s.pair_id AND h.commit_time <= s.commit_time) AS destination_version
    FROM source_history s
)
SELECT found.*, coalesce(source_version = destination_version, false) AS same_version,
    (epoch_us(commit_time) - epoch_us(as_of)) / 1e6 AS shift_seconds
FROM found LEFT JOIN destination_history USING (pair_id, version)
