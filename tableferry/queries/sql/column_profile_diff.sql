WITH both_sides AS (
    SELECT *, 1 AS s, 0 AS d FROM source_rows
    UNION ALL
    SELECT *, 0, 1 FROM destination_rows
), figures AS (
    SELECT pair_id, s = 1 AS is_source,
        {nulls: count(*) - count(COLUMNS(* EXCLUDE (pair_id, s, d))),
         different: count(DISTINCT COLUMNS(* EXCLUDE (pair_id, s, d))),
         low: min(COLUMNS(* EXCLUDE (pair_id, s, d)))::VARCHAR,
         high: max(COLUMNS(* EXCLUDE (pair_id, s, d)))::VARCHAR}
    FROM both_sides
    GROUP BY pair_id, s
), profiles AS (
    SELECT pair_id, is_source, column_name, f.nulls, f.different,
        if(column_name = 'updated_at', strftime(try_cast(f.low AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'),
            f.low) AS low,
        if(column_name = 'updated_at', strftime(try_cast(f.high AS TIMESTAMP), '%Y-%m-%d %H:%M:%S.%f'),
            f.high) AS high
    FROM (UNPIVOT figures ON COLUMNS(* EXCLUDE (pair_id, is_source)) INTO NAME column_name VALUE f)
)
SELECT pair_id, column_name,
    coalesce(s.nulls, 0) AS source_nulls, coalesce(d.nulls, 0) AS destination_nulls,
    coalesce(s.different, 0) AS source_distinct, coalesce(d.different, 0) AS destination_distinct,
    s.low AS source_min, d.low AS destination_min, s.high AS source_max, d.high AS destination_max,
    source_nulls = destination_nulls AND source_distinct = destination_distinct
        AND s.low IS NOT DISTINCT FROM d.low AND s.high IS NOT DISTINCT FROM d.high AS is_match
FROM (FROM profiles WHERE is_source) s
FULL JOIN (FROM profiles WHERE NOT is_source) d USING (pair_id, column_name)
